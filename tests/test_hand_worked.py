"""Analyses of the action and click logs on a few rows whose results are worked out by hand."""

from __future__ import annotations

from shopflow import schemas
from shopflow.plans import ads, attribution, audience, click_times, products, searches, visits

_ACTION = {f.name: None for f in schemas.USER_VISIT_ACTION} | {
    "user_id": 1, "session_id": "s", "page_id": 1, "click_category_id": -1, "click_product_id": -1, "city_id": 1}


def action_log(spark, *rows: dict):
    """Raw actions of 1 March 2025: ``at`` is the clock time, and seq follows the order given."""
    full = [_ACTION | {"seq": i} | {("action_time" if k == "at" else k): f"2025-03-01 {v}" if k == "at" else v for k, v in r.items()}
            for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.USER_VISIT_ACTION) for r in full], schemas.USER_VISIT_ACTION)


def click_log(spark, *lines: str):
    """Raw click messages on one topic partition."""
    rows = [{"value": v, "kafka_partition": 0, "kafka_offset": i, "arrival_time": None} for i, v in enumerate(lines)]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.AD_CLICK_LOG) for r in rows], schemas.AD_CLICK_LOG)


def test_payments_go_to_the_last_ad_before_them(spark):
    noon = 1_740_830_400_000  # 2025-03-01 12:00:00 UTC
    clicks = click_log(spark, f"{noon - 9000} n c 1 early", f"{noon} n c 1 late", f"{noon} n c 1 later",
                       f"{noon + 1} n c 2 after", "broken line")
    paid = {"pay_category_ids": "3"}
    log = action_log(spark, {"at": "12:00:00", **paid}, {"at": "11:59:59", **paid}, {"at": "11:00:00", **paid},
                     {"at": "12:00:00", "user_id": 2, **paid}, {"at": "12:30:00", "order_category_ids": "1", **paid},
                     {"at": "12:00:01", **paid})
    got = {r.ad_id: tuple(r)[1:] for r in attribution.ad_payment_attribution(clicks, log).collect()}
    assert got == {"early": (1, 1, 1), "late": (1, 2, 1), "later": (1, 0, 0), "after": (1, 0, 0)}


def test_related_products_count_each_session_once(spark):
    def click(session, product):
        return {"at": "10:00:00", "session_id": session, "click_category_id": 1, "click_product_id": product}
    log = action_log(spark, *(click("a", p) for p in (1, 2, 2, 3)), *(click("b", p) for p in (1, 3)),
                     click("c", 4), *(click(None, p) for p in (1, 4)))
    got = [tuple(r) for r in products.related_products(log, 1).orderBy("product_id").collect()]
    assert got == [(1, 3, 2, 1), (2, 1, 1, 1), (3, 1, 2, 1)]


def test_sessions_with_many_products_count_every_pair_once(spark):
    log = action_log(spark, *({"at": "10:00:00", "click_category_id": 1, "click_product_id": p} for p in range(23)))
    counts = products.product_pair_counts(log, block=5).collect()
    assert sorted((r.a, r.b, r.session_count) for r in counts) == [(a, b, 1) for a in range(23) for b in range(a + 1, 23)]


def test_searches_are_followed_by_the_very_next_action_only(spark):
    log = action_log(
        spark, {"at": "10:00:00", "search_keyword": " Éclair "}, {"at": "10:00:00", "click_category_id": 5},
        {"at": "10:00:05", "search_keyword": "éclair", "user_id": 2}, {"at": "10:00:06"}, {"at": "10:00:07", "click_category_id": 5},
        {"at": "10:00:00", "session_id": None, "search_keyword": "tea"}, {"at": "10:00:01", "session_id": None, "click_category_id": 5},
        {"at": "10:00:08", "search_keyword": "  "})
    got = {tuple(r) for r in searches.search_keyword_report(log).collect()}
    assert got == {("éclair", 2, 2, 1, 0.5), ("tea", 1, 1, 0, 0.0)}


def test_the_earliest_of_the_longest_streaks(spark):
    days = {"a": ["2025-02-27", "2025-02-28", "2025-03-01", "2025-03-05"], "b": ["2025-12-31", "2026-01-01", "2026-01-03", "2026-01-04", "2026-01-04"],
            "c": ["2025-03-09", "2025-02-30"], "d": ["nonsense"]}
    rows = spark.createDataFrame([(day, user, 30) for user, all_ in days.items() for day in all_], "day string, user_id string, age int")
    got = {(r.user_id, r.streak_days, str(r.first_day), str(r.last_day)) for r in audience.longest_active_streaks(rows).collect()}
    assert got == {("a", 3, "2025-02-27", "2025-03-01"), ("b", 2, "2025-12-31", "2026-01-01"), ("c", 1, "2025-03-09", "2025-03-09")}


def test_bursts_stand_out_from_the_day_before(spark):
    hour = 3_600_000
    start = 483_564 * hour  # 2025-03-01 12:00:00 UTC
    quiet = [f"{start - i * hour} n c 1 steady" for i in range(1, 14) for _ in range(4)]
    steady = [f"{start} n c 1 steady"] * 19 + [f"{start + hour} n c 1 steady"] * 20
    new = [f"{start} n c 1 new"] * 10 + [f"{start + hour} n c 1 new"] * 9
    got = {(r.ad_id, str(r.hour), r.click_count, r.baseline) for r in click_times.ad_click_bursts(click_log(spark, *quiet, *steady, *new)).collect()}
    # In 13 of 24 hours the steady ad had 4 clicks, so 19 are too few and 20 are a burst.
    assert got == {("new", "2025-03-01 12:00:00", 10, 0.0), ("steady", "2025-03-01 13:00:00", 20, 4.0)}


def test_screening_keeps_clicks_without_a_user(spark):
    rows = [(0, i, "2025-03-01", user, "7") for i, user in enumerate(["a", "a", None, None, "b"])]
    clicks = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, day string, user_id string, ad_id string")
    assert sorted(r.kafka_offset for r in ads.admitted_clicks(clicks, threshold=2).collect()) == [2, 3, 4]
    assert ads.admitted_clicks(clicks.limit(0), threshold=2).count() == 0


def test_replays_do_not_put_a_user_on_the_blacklist(spark):
    # "a" clicks twice and "b" once, read three times over; clicks without a user are never screened.
    rows = [(0, i, "2025-03-01", user, "7") for i, user in enumerate(["a", "a", "b", None, None])]
    clicks = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, day string, user_id string, ad_id string")
    messages = clicks.union(clicks).union(clicks)
    assert {r.user_id for r in ads.blacklist_users(messages, 2).collect()} == {"a", "b", None}
    assert [r.user_id for r in ads.blacklist_of_messages(messages, 2).collect()] == ["a"]
    assert sorted(r.kafka_offset for r in ads.admitted_clicks(clicks, 2, messages).collect()) == [2, 3, 4]
    assert ads.blacklist_of_messages(messages.limit(0), 2).count() == 0


def test_daily_report_with_missing_sessions_unknown_cities_and_copies(spark):
    click = {"at": "10:00:00", "click_category_id": 3}
    log = action_log(spark, click, {**click, "session_id": None}, {**click, "user_id": 2, "city_id": 9},
                     {"at": "11:00:00", "session_id": "t", "city_id": 2, "pay_category_ids": "3"}, {"at": "25:00:00", "user_id": 3})
    # City 2 is listed twice, so that its actions count twice; users and sessions never do.
    cities = spark.createDataFrame([(1, "x", "north"), (2, "y", "south"), (2, "z", "south")], schemas.CITY_INFO)
    got = {(str(r.day), r.area): tuple(r)[2:] for r in visits.daily_site_report(log.union(log), cities).collect()}
    total, north, south = (2, 2, 5, 3, 0, 2), (1, 1, 2, 2, 0, 0), (1, 1, 2, 0, 0, 2)
    assert got == {(day, area): row for day in ("2025-03-01", "None") for area, row in ((None, total), ("north", north), ("south", south))}
    assert visits.daily_site_report(log.limit(0), cities).count() == 0
