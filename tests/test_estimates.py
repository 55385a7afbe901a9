"""Analyses that estimate or model, against exact counts and plain calculations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.plans import audience, click_times, sequences, spans
from shopflow.plans.ads import parse_clicks
from shopflow.sources import read_ad_click_log, read_user_activity
from tests.test_hand_worked import action_log


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_every_span_is_within_five_percent(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    by_day = defaultdict(set)
    for r in audience.distinct_user_days(read_user_activity(spark, root)).collect():
        by_day[r.day].add(r.user_id)

    def users(first, last):
        return set().union(*(u for day, u in by_day.items() if first <= day <= last))
    found = spans.active_users_by_span_job(spark, root).collect()
    assert {(r.first_day, r.last_day) for r in found} == {(a, b) for a in by_day for b in by_day if a <= b}
    assert len(found) == len(by_day) * (len(by_day) + 1) // 2
    for r in found:
        now = users(r.first_day, r.last_day)
        before = users(r.first_day - (r.last_day - r.first_day) - dt.timedelta(1), r.first_day - dt.timedelta(1))
        assert abs(r.active_users - len(now)) <= 0.05 * len(now), r
        assert abs(r.returning_users - len(now & before)) <= 0.05 * len(now | before), r
        assert before or r.returning_users == 0


def test_spans_without_activity(spark):
    nothing = spark.createDataFrame([("bad day", "1", 3)], "day string, user_id string, age int")
    assert spans.active_users_by_span(spans.daily_user_summaries(nothing)).count() == 0


@pytest.mark.parametrize("keys", [["area", "day"], ["area"]])
def test_delay_percentiles_are_within_half_a_percent(spark, data_dir, keys):
    messages = read_ad_click_log(spark, f"{data_dir}/sf0.1")
    delays = defaultdict(list)
    clicks = parse_clicks(messages, ["area", "day", "ts", "arrival_time"])
    for *key, delay in clicks.select(*keys, F.unix_millis("arrival_time") - F.unix_millis("ts")).collect():
        delays[tuple(key)].append(delay)
    found = click_times.click_delay_percentiles(click_times.click_delay_summaries(messages), *keys).collect()
    assert {tuple(r)[:len(keys)] for r in found} == set(delays)
    for r in found:
        exact = np.sort(delays[tuple(r)[:len(keys)]])
        assert r.click_count == len(exact)
        for q in (50, 90, 99):
            value = r[f"p{q}_ms"]
            assert value in exact
            assert np.searchsorted(exact, value) <= (q + 0.5) / 100 * len(exact)
            assert np.searchsorted(exact, value, side="right") >= (q - 0.5) / 100 * len(exact)


def plain_impact(walks: list[tuple[list[int], bool]]) -> dict[int, tuple[int, float, float | None]]:
    """The same model by solving its equations directly, once without each page."""
    pages = sorted({p for walk, _ in walks for p in walk})
    steps, views, starts, pays = Counter(), Counter(), Counter(), Counter()
    for walk, paid in walks:
        views.update(walk)
        steps.update(zip(walk, walk[1:]))
        if walk:
            starts[walk[0]] += 1
            pays[walk[-1]] += paid

    def chances(without=None):
        system, right = np.eye(len(pages)), np.zeros(len(pages))
        for i, a in enumerate(pages):
            if a != without:
                right[i] = pays[a] / views[a]
                system[i] -= [steps[a, b] / views[a] for b in pages]
        return np.linalg.solve(system, right)
    chance = chances()
    first = np.array([starts[p] for p in pages])
    return {p: (views[p], chance[i], 1 - first @ chances(p) / (first @ chance) if sum(pays.values()) else None) for i, p in enumerate(pages)}


def plain_sequences(walks: list[list[int]], least: int) -> dict[tuple, int]:
    """All sequences of two or more pages that ``least`` walks hold, grown page by page."""
    found = {}

    def grow(pages: tuple, rests: list[list[int]]) -> None:
        if len(rests) < least:
            return
        if len(pages) > 1:
            found[pages] = len(rests)
        for page in {p for rest in rests for p in rest}:
            grow((*pages, page), [rest[rest.index(page) + 1:] for rest in rests if page in rest])
    grow((), walks)
    return found


@pytest.mark.parametrize("rows_per_chunk", [25, 100, 1_000_000])
def test_frequent_sequences_match_plain_growth(spark, rows_per_chunk):
    rng, walks = random.Random(8), []
    for _ in range(39):
        walks.append(rng.choices(range(6), weights=[5, 4, 3, 1, 1, 1], k=rng.randint(3, 13)))
    walks.append(rng.choices(range(6), k=150))  # a crawler
    rows = [{"session_id": f"s{s}", "page_id": p, "at": f"10:{i // 120:02d}:{i // 2 % 60:02d}"} for s, walk in enumerate(walks) for i, p in enumerate(walk)]
    log = action_log(spark, *rows, {"session_id": None, "at": "10:00:00"})
    found = sequences.frequent_page_sequences(log.union(log.limit(20)), 0.2, 3, rows_per_chunk).collect()
    expected = plain_sequences(walks, 8)
    assert len(found) == len(expected) and max(map(len, expected)) > 3
    assert {tuple(r.pages): (r.session_count, r.support) for r in found} == {k: (n, n / 40) for k, n in expected.items()}


def test_sessions_are_not_stored_for_rare_sequences(spark, monkeypatch):
    """Every session views every page, in an order of its own: all pages are frequent, but no two in one order."""
    rng, stored_rows, stored = random.Random(9), [], sequences.stored
    rows = [{"session_id": f"s{s}", "page_id": p, "at": f"10:00:{i:02d}"} for s in range(60) for i, p in enumerate(rng.sample(range(10), 10))]

    def counted(df, name):
        table = stored(df, name)
        stored_rows.append(table.count())
        return table
    monkeypatch.setattr(sequences, "stored", counted)
    assert sequences.frequent_page_sequences(action_log(spark, *rows), 0.9, 10).count() == 0
    assert sum(stored_rows) < 2 * len(rows)


def test_no_sequences_without_sessions(spark):
    assert sequences.frequent_page_sequences(action_log(spark, {"at": "10:00:00", "session_id": None})).count() == 0
