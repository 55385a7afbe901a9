"""Small inputs built here, with expected rows worked out by hand, for both sides of
every as-written switch."""

from __future__ import annotations

import datetime as dt

import pytest

from shopflow.plans import actions as act, ads, audience, categories, pageflow
from shopflow.sources import read_activity_text, read_shop_visits_text
from shopflow.schemas import AD_CLICK_LOG, USER_VISIT_ACTION

# Made-up actions: (seq, session, page, action_time, click category, order ids, pay ids).
ACTIONS = [
    (1, "s_1", 1, "2024-03-01 10:00:00", 7, None, None),
    (2, "s_1", 2, "2024-03-01 10:00:00", 7, "9", None),
    (3, "s_1", 3, "2024-03-01 10:00:05", -1, "7,8,8", "9"),
    (4, "s_2", 1, "2024-03-01 11:00:00", 8, None, None),
    (5, "s_2", 9, "2024-03-01 11:00:01", -1, None, None),
    (6, "s_2", 2, "2024-03-01 11:00:02", 8, None, None),
    (7, "s_3", 1, "2024-03-02 00:00:00", -1, None, "5,7,"),
    (8, "s_4", 1, "2024-02-29 23:59:59", 7, None, None),
]


@pytest.fixture
def raw_actions(spark):
    rows = [(t[:10], 1, s, p, t, None, c, -1 if c == -1 else 1, o, None, y, None, 1, q)
            for q, s, p, t, c, o, y in ACTIONS]
    rows.append(rows[0])  # the same seq loaded twice
    rows.append(("2024-03-01", 1, "s_5", 1, "2024-03-01T10:00:00", None, 7, 1, None, None, None,
                 None, 1, 9))
    return spark.createDataFrame(rows, USER_VISIT_ACTION)


def test_top_categories_in_range(raw_actions):
    counted = act.valid_actions(raw_actions, ["kind", "category_ids"], "2024-03-01", "2024-03-02")
    got = [tuple(r) for r in categories.top_categories(categories.category_counts(counted)).collect()]
    assert got == [(8, 2, 2, 0), (7, 2, 1, 1), (5, 0, 0, 1)]


def test_top_categories_as_written_bounds(raw_actions):
    counted = act.valid_actions(raw_actions, ["kind", "category_ids"], None, "2024-03-01")
    got = [tuple(r) for r in categories.top_categories(categories.category_counts(counted)).collect()]
    assert got[:2] == [(7, 3, 1, 0), (8, 2, 2, 0)]


def test_top_sessions(raw_actions):
    acts = act.valid_actions(raw_actions, ["kind", "category_ids", "click_category_id", "session_id"],
                             "2024-03-01", "2024-03-02")
    top = categories.top_categories(categories.category_counts(acts))
    got = {tuple(r) for r in categories.top_sessions(acts, top).collect()}
    assert got == {(7, "s_1", 2, 1), (8, "s_2", 2, 1)}


def test_rejects_and_events(raw_actions):
    assert [tuple(r) for r in act.action_rejects(raw_actions).collect()] == \
        [(9, "2024-03-01T10:00:00", "bad_time")]
    events = act.category_action_events(raw_actions).where("seq = 3").orderBy("pos").collect()
    assert [(e.kind, e.pos, e.category_id) for e in events] == [("order", 1, 7), ("order", 2, 8),
                                                               ("order", 3, 8)]


def test_page_flow(raw_actions):
    got = {(r.from_page, r.to_page): (r.transitions, r.views)
           for r in pageflow.page_flow_conversion(raw_actions, [1, 2, 3, 4], "2024-03-01",
                                                  "2024-03-02").collect()}
    assert got == {(1, 2): (1, 3), (2, 3): (1, 2)}


# Made-up ad clicks: (offset ms from 2024-03-01, city, user, ad); area is always north.
CLICKS = [(1000, "n1", "u1", "a"), (2000, "n1", "u1", "a"), (9999, "n2", "u1", "a"),
          (10000, "n2", "u1", "a"), (11000, "n1", "u2", "b"), (12000, "n1", "u3", "b"),
          (12500, "n1", "u4", "b"), (86400000, "n1", "u2", "b")]
BASE_MS = 1709251200000


@pytest.fixture
def raw_clicks(spark):
    arrival = dt.datetime(2024, 3, 1, 1)
    rows = [(f"{BASE_MS + off} north {city} {user} {ad}", 0, i, arrival)
            for i, (off, city, user, ad) in enumerate(CLICKS)]
    rows += [rows[0], ("", 1, 0, arrival), ("1709251200000 north", 1, 1, arrival),
             ("x north n1 u1 a", 1, 2, arrival), (f"{BASE_MS + 1000} north n1 u1 a", 1, 3, arrival)]
    return spark.createDataFrame(rows, AD_CLICK_LOG)


def test_click_parsing_and_rejects(raw_clicks):
    assert ads.parse_clicks(raw_clicks).count() == 9  # a retry at a new offset counts again
    assert sorted(r.reason for r in ads.click_line_rejects(raw_clicks).collect()) == \
        ["bad_time", "too_few_fields", "too_few_fields"]


def test_blacklist_and_totals(raw_clicks):
    clicks = ads.parse_clicks(raw_clicks)
    assert [r.user_id for r in ads.blacklist_users(clicks, threshold=2).collect()] == ["u1"]
    totals = {(str(r.day), r.city, r.ad_id): r.click_count
              for r in ads.ad_click_totals(clicks).collect()}
    assert totals == {("2024-03-01", "n1", "a"): 3, ("2024-03-01", "n2", "a"): 2,
                      ("2024-03-01", "n1", "b"): 3, ("2024-03-02", "n1", "b"): 1}
    assert ads.ad_clicks_per_second(clicks).count() == 7  # rows 6 and 7 share a second, as do row 1 and its retry


def test_top_ads_json_both_ways(raw_clicks):
    clicks = ads.parse_clicks(raw_clicks)
    merged = ads.top_ads_json(ads.top_ads_per_area(clicks)).where("day = '2024-03-01'").first()
    assert merged.ads == '[{"a":5},{"b":3}]'
    per_city = ads.top_ads_per_city_ad(clicks).where("day = '2024-03-01'").orderBy("rank").collect()
    assert [(r.city, r.ad_id, r.click_count) for r in per_city] == \
        [("n1", "a", 3), ("n1", "b", 3), ("n2", "a", 2)]


def test_click_trend_window(raw_clicks):
    clicks = ads.parse_clicks(raw_clicks)
    first = {r.bucket_start.second: r.click_count for r in ads.click_trend(clicks).where(
        "window_start = timestamp'2024-03-01 00:00:00'").collect()}
    assert first == {0: 4, 10: 4}
    # Each non-empty bucket lies in six windows.
    assert ads.click_trend(clicks).count() == 6 * ads.click_counts_per_bucket(clicks).count()


def test_shop_visits_from_text(spark, scratch):
    path = f"{scratch}/visits.txt"
    lines = ["u1 a"] * 3 + ["u2 a"] * 2 + ["u3 a", "u5 a", "u5 a", "u5 a"] + \
            ["u1 b"] * 2 + ["u2 b", "u4 b", "u4 b", "u5 b"] + ["u2 c", "u2 c", "u3 c", "u6 c"]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    visits = read_shop_visits_text(spark, path)
    assert {(r.shop, r.visitor_count) for r in audience.shop_unique_visitors(visits).collect()} == \
        {("a", 4), ("b", 4), ("c", 3)}
    top = audience.shop_top_visitors(visits).orderBy("shop", "rank").collect()
    assert [(r.shop, r.user_id) for r in top] == [
        ("a", "u1"), ("a", "u5"), ("a", "u2"), ("b", "u1"), ("b", "u4"), ("b", "u2"),
        ("c", "u2"), ("c", "u3"), ("c", "u6")]


def test_activity_from_text_both_ways(spark, scratch):
    path = f"{scratch}/activity.csv"
    with open(path, "w") as f:
        f.write("2024-01-31,p,20\n2024-02-01,p,21\n2024-02-11,q,30\n2024-03-12,q,30\n"
                "2024-02-30,r,40\n,r,\n")
    activity = read_activity_text(spark, path)
    assert tuple(audience.user_age_summary(activity).first()) == (3, 30.333333333333332)
    assert tuple(audience.user_age_summary(activity, truncate=True).first()) == (3, 30.0)
    assert {r.user_id for r in audience.consecutive_active_days(activity).collect()} == {"p"}
    assert {r.user_id for r in audience.consecutive_days_as_written(activity).collect()} == {"q"}
    assert tuple(audience.active_user_age_summary(activity).first()) == (1, 21.0)


def test_empty_summary_is_zero_and_null(spark):
    empty = spark.createDataFrame([], "day string, user_id string, age int")
    assert tuple(audience.user_age_summary(empty).first()) == (0, None)
    assert tuple(audience.user_age_summary(empty, truncate=True).first()) == (0, None)
