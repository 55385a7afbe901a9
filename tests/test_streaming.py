"""Streams equal batch: the click log is replayed as files over several micro-batches,
stopped, extended with a later file and a replay of earlier messages, and restarted from
its checkpoint. Every store's final content must equal the batch job's result."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflow.plans import ads
from shopflow.sources import read_ad_click_log, stream_ad_click_log
from shopflow.streaming import jobs
from shopflow.streaming.store import BatchStore
from tests.conftest import assert_same_rows

AVAILABLE_NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def click_files(data_dir, tmp_path_factory):
    """Three arrival-ordered slices of the small click log, plus a replay of messages of
    the first slice, as separate files."""
    table = pq.read_table(f"{data_dir}/odd/ad_click_log.parquet")
    table = table.take(pc.sort_indices(table, [("arrival_time", "ascending")]))
    third = table.num_rows // 3
    folder = tmp_path_factory.mktemp("clicks")
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third),
             table.slice(0, 500)]
    paths = []
    for i, part in enumerate(parts):
        path = folder / f"part-{i}.parquet"
        pq.write_table(part, path)
        paths.append(path)
    return folder, paths


def _run_in_two_sessions(spark, click_files, scratch, start, **kwargs):
    """Run over the first two files (one file per batch), stop, add the rest, restart."""
    folder, paths = click_files
    live = f"{scratch}/in"
    os.makedirs(live)
    for p in paths[:2]:
        shutil.copy(p, live)
    store, checkpoint = f"{scratch}/store", f"{scratch}/checkpoint"
    for step in range(2):
        raw = stream_ad_click_log(spark, live, max_files_per_trigger=1)
        start(raw, store, checkpoint, trigger=AVAILABLE_NOW, **kwargs).awaitTermination()
        if step == 0:
            for p in paths[2:]:
                shutil.copy(p, live)
    return store


@pytest.fixture(scope="module")
def batch_raw(spark, data_dir):
    return read_ad_click_log(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def batch_clicks(batch_raw):
    return ads.parse_clicks(batch_raw)


def test_daily_totals_stream_equals_batch(spark, click_files, scratch, batch_clicks):
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_daily_totals_stream)
    assert_same_rows(jobs.read_daily_totals(spark, store).collect(),
                     ads.ad_click_totals(batch_clicks).collect())


def test_increment_stream_equals_batch(spark, click_files, scratch, batch_clicks):
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_increment_stream)
    assert_same_rows(jobs.read_increment_totals(spark, store).collect(),
                     ads.ad_click_totals(batch_clicks).collect())


def test_blacklist_stream_equals_batch(spark, click_files, scratch, batch_clicks):
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_blacklist_stream,
                                 threshold=20)
    expected = ads.blacklist_users(batch_clicks, threshold=20).collect()
    assert expected
    assert_same_rows(jobs.read_blacklist(spark, store).collect(), expected)


def test_screening_stream_lists_the_same_users(spark, click_files, scratch, batch_clicks):
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_screening_stream,
                                 threshold=20)
    screened = jobs.read_screening(spark, store)
    listed = {r.user_id for r in screened.where("listed").select("user_id").distinct().collect()}
    assert listed == {r.user_id for r in ads.blacklist_users(batch_clicks, 20).collect()}
    full = ads.user_ad_daily_clicks(batch_clicks)
    unlisted = screened.where(~F.col("listed")).drop("listed")
    assert_same_rows(unlisted.collect(),
                     full.join(screened.where("listed").select("user_id"), "user_id", "left_anti")
                     .select("day", "ad_id", "user_id", "click_count").collect())


def test_top_ads_stream_equals_batch(spark, click_files, scratch, batch_clicks):
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_top_ads_stream)
    assert_same_rows(jobs.read_top_ads(spark, store).collect(),
                     ads.top_ads_json(ads.top_ads_per_area(batch_clicks)).collect())


def test_trend_stream_equals_batch(spark, click_files, scratch, batch_clicks):
    emitted = []
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_trend_stream,
                                 emit=lambda rows, batch_id: emitted.append(rows.count()))
    assert emitted
    assert_same_rows(jobs.read_trend(spark, store).collect(),
                     ads.click_trend(batch_clicks).collect())


def test_click_ingest_equals_batch(spark, click_files, scratch, batch_clicks, batch_raw):
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_click_ingest)
    written = jobs.read_ingested_clicks(spark, store)
    assert_same_rows(written.select(*ads.CLICK_COLUMNS).collect(), batch_clicks.collect())
    assert_same_rows(jobs.read_ingest_rejects(spark, store).collect(), ads.click_line_rejects(batch_raw).collect())
    files = [f for f in written.inputFiles() if "day=" in f]
    assert len(files) == len({os.path.dirname(f) for f in files})  # one per batch and day


def test_watermarked_totals_never_exceed_batch(spark, click_files, scratch, batch_clicks):
    store = _run_in_two_sessions(spark, click_files, scratch,
                                 jobs.start_watermarked_daily_totals_stream)
    got = jobs.read_watermarked_daily_totals(spark, store)
    full = ads.ad_click_totals(batch_clicks)
    over = got.join(full.withColumnRenamed("click_count", "full"), ["day", "area", "city", "ad_id"],
                    "left").where(F.col("full").isNull() | (F.col("click_count") > F.col("full")))
    assert over.count() == 0
    assert got.agg(F.sum("click_count")).first()[0] > 0.9 * batch_clicks.count()


def _counter_rows(spark, day_counts):
    return spark.createDataFrame(
        [("2024-03-01", "north", "n1", ad, n) for ad, n in day_counts],
        "day string, area string, city string, ad_id string, click_count bigint") \
        .withColumn("day", F.to_date("day"))


def test_replayed_batch_changes_nothing(spark, scratch):
    store = BatchStore(f"{scratch}/counter", jobs.TOTALS_SCHEMA, jobs.PLACE_KEYS, "sum", ("day",), merge_every=2)
    rows = _counter_rows(spark, [("a", 2)])
    for batch_id in (0, 0, 1, 2, 2, 3, 3, 4, 4):  # 2 and 4 also write a base
        store.write(rows, batch_id)
        assert store.view(spark).first().click_count == 2 * (batch_id + 1)


def test_half_written_batch_is_replaced(spark, scratch):
    store = BatchStore(f"{scratch}/members", jobs.USERS_SCHEMA, mode="set")
    store.write(spark.createDataFrame([("u0",)], "user_id string"), 0)
    # As left by a task that was cut off: part of the batch, which readers of earlier batches don't see.
    spark.createDataFrame([("u1",)], "user_id string").write.parquet(f"{store.root}/query=none/batches/since=0/batch_id=1")
    assert [r.user_id for r in store.view(spark, 1).collect()] == ["u0"]
    store.write(spark.createDataFrame([("u1",), ("u2",)], "user_id string"), 1)
    assert sorted(r.user_id for r in store.view(spark).collect()) == ["u0", "u1", "u2"]


@pytest.mark.parametrize("mode", ["sum", "latest"])
@pytest.mark.parametrize("days", [(), ("day",)])
def test_merging_batches_changes_no_view(spark, scratch, mode, days):
    batches = [[("a", 1)], [("a", 2), ("b", 1)], [("c", 5)], [("a", 1)], [], [("b", 3)], [("a", 7)]]
    store = BatchStore(f"{scratch}/store", jobs.TOTALS_SCHEMA, jobs.PLACE_KEYS, mode, days, merge_every=2)
    expected = {}
    for batch_id, counts in enumerate(batches):
        before = dict(expected)
        store.write(spark.createDataFrame([], jobs.TOTALS_SCHEMA) if not counts else _counter_rows(spark, counts), batch_id)
        for ad, n in counts:
            expected[ad] = n + (expected.get(ad, 0) if mode == "sum" else 0)
        # What a batch and its replay look at: the content before it and with it.
        for upto, content in ((batch_id, before), (batch_id + 1, expected), (None, expected)):
            assert {r.ad_id: r.click_count for r in store.view(spark, upto).collect()} == content


def test_reads_stay_bounded_over_many_batches(spark, scratch):
    store = BatchStore(f"{scratch}/store", jobs.USERS_SCHEMA, mode="set", merge_every=8)
    for batch_id in range(45):
        store.write(spark.createDataFrame([(f"u{batch_id}",)], "user_id string").coalesce(1), batch_id)
    files = [f for folder in store.folders(spark) for f in spark.read.parquet(folder).inputFiles()]
    assert len([f for f in files if "/batches/" in f]) == 5  # 45 = 5 * 8 + 5
    assert len([f for f in files if "/base/" in f]) <= spark.sparkContext.defaultParallelism
    assert store.view(spark).count() == 45


def test_offset_ranges_over_several_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "OFFSETS_PER_BLOCK", 10)
    store = jobs.offsets_store(scratch, "few")

    def messages(*offsets):
        return spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "kafka_partition int, kafka_offset long")
    store.write(jobs.ranges_with(messages(*range(5, 25), 27), store, 0), 0)
    new = messages(4, 9, 10, 24, 25, 26, 27, 31)
    assert sorted(jobs.unseen_messages(new, store, 1).collect()) == [(p, o) for p in (0, 1) for o in (4, 25, 26, 31)]
    store.write(jobs.ranges_with(new, store, 1), 1)
    assert sorted((r.kafka_partition, r.block, [tuple(x) for x in r.ranges]) for r in store.view(spark).collect()) == [
        (p, *r) for p in (0, 1) for r in ((0, [(4, 9)]), (1, [(10, 19)]), (2, [(20, 27)]), (3, [(31, 31)]))]


def test_arrival_time_trend_stream_equals_batch(spark, click_files, scratch, batch_clicks):
    emitted = []
    store = _run_in_two_sessions(spark, click_files, scratch, jobs.start_trend_stream,
                                 window_col="arrival_time",
                                 emit=lambda rows, batch_id: emitted.append(rows.collect()))
    assert emitted and all(emitted)
    expected = ads.click_trend_by_arrival(batch_clicks)
    assert_same_rows(jobs.read_trend(spark, store, window_col="arrival_time").collect(),
                     expected.collect())
    # Every emitted row is a window's full sum as of its batch, so the last emission of a
    # window equals its final value whenever no later batch touched it.
    final = {(r.window_start, r.bucket_start): r.click_count for r in expected.collect()}
    last = {(r.window_start, r.bucket_start): r.click_count for batch in emitted for r in batch}
    assert all(final[k] >= v for k, v in last.items())


@pytest.mark.parametrize("start, read, kwargs", [
    (jobs.start_top_ads_stream, jobs.read_top_ads, {}),
    (jobs.start_screening_stream, jobs.read_screening, {"threshold": 2}),
    (jobs.start_trend_stream, jobs.read_trend, {"window_col": "arrival_time"}),
])
def test_batches_without_valid_clicks(spark, scratch, start, read, kwargs):
    # Made-up messages for the test: the first file holds only malformed lines.
    arrival = dt.datetime(2024, 3, 1, 1, tzinfo=dt.timezone.utc)
    live = f"{scratch}/in"
    os.makedirs(live)
    schema = pa.schema([("value", pa.string()), ("kafka_partition", pa.int32()),
                        ("kafka_offset", pa.int64()), ("arrival_time", pa.timestamp("us", "UTC"))])
    files = [[("", 0, 0), ("x north n1 u1 a", 0, 1), (None, 0, 2)],
             [("1709251201000 north n1 u1 a", 0, 3), ("1709251202000 north n1 u1 a", 0, 4)]]
    for i, rows in enumerate(files):
        pq.write_table(pa.table({"value": [r[0] for r in rows],
                                 "kafka_partition": [r[1] for r in rows],
                                 "kafka_offset": [r[2] for r in rows],
                                 "arrival_time": [arrival] * len(rows)}, schema=schema),
                       f"{live}/part-{i}.parquet")
    raw = stream_ad_click_log(spark, live, max_files_per_trigger=1)
    start(raw, f"{scratch}/store", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW,
          **kwargs).awaitTermination()
    assert read(spark, f"{scratch}/store", **({"window_col": "arrival_time"}
                                              if "window_col" in kwargs else {})).count() > 0


def _write_messages(folder: str, name: str, rows: list[tuple]) -> None:
    """Write made-up messages (epoch seconds, user, offset), all of one ad and partition."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("value", pa.string()), ("kafka_partition", pa.int32()),
                        ("kafka_offset", pa.int64()), ("arrival_time", pa.timestamp("us", "UTC"))])
    pq.write_table(pa.table({
        "value": [f"{1000 * second} north n1 {user} a" for second, user, _ in rows],
        "kafka_partition": [0] * len(rows), "kafka_offset": [r[2] for r in rows],
        "arrival_time": [dt.datetime.fromtimestamp(r[0], dt.timezone.utc) for r in rows]}, schema=schema),
        f"{folder}/{name}.parquet")


@pytest.mark.parametrize("start, read, expected", [
    (jobs.start_daily_totals_stream, jobs.read_daily_totals, ads.ad_click_totals),
    (jobs.start_increment_stream, jobs.read_increment_totals, ads.ad_click_totals),
    (jobs.start_top_ads_stream, jobs.read_top_ads, lambda c: ads.top_ads_json(ads.top_ads_per_area(c))),
    (jobs.start_trend_stream, jobs.read_trend, ads.click_trend),
])
def test_restart_after_a_crash_between_store_and_checkpoint(
        spark, click_files, scratch, batch_clicks, start, read, expected):
    """Without its last commit the checkpoint is as after such a crash: the batch runs again."""
    store = _run_in_two_sessions(spark, click_files, scratch, start)
    commits = f"{scratch}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    start(stream_ad_click_log(spark, f"{scratch}/in", max_files_per_trigger=1), store, f"{scratch}/checkpoint",
          trigger=AVAILABLE_NOW).awaitTermination()
    assert os.path.exists(f"{commits}/{last}")
    assert_same_rows(read(spark, store).collect(), expected(batch_clicks).collect())


def test_store_refuses_a_second_checkpoint(spark, scratch):
    _write_messages(f"{scratch}/in", "a", [(1740960000, "u1", 0)])
    raw = stream_ad_click_log(spark, f"{scratch}/in")
    jobs.start_increment_stream(raw, f"{scratch}/store", f"{scratch}/one", trigger=AVAILABLE_NOW).awaitTermination()
    with pytest.raises(Exception, match="belongs to another query"):
        jobs.start_increment_stream(raw, f"{scratch}/store", f"{scratch}/two", trigger=AVAILABLE_NOW).awaitTermination()


def _in_two_batches(spark, scratch, start, first, second, **kwargs):
    for name, rows in (("a", first), ("b", second)):
        _write_messages(f"{scratch}/in", name, rows)
        query = start(stream_ad_click_log(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/checkpoint",
                      trigger=AVAILABLE_NOW, **kwargs)
        query.awaitTermination()
    return query


def test_screening_drops_later_clicks_of_listed_users(spark, scratch):
    t = 1740960000
    _in_two_batches(spark, scratch, jobs.start_screening_stream, [(t, "u1", 0), (t, "u1", 1), (t, "u2", 2)],
                    [(t, "u1", 3), (t, "u2", 4), (t, "u2", 2)], threshold=2)
    found = {r.user_id: (r.click_count, r.listed) for r in jobs.read_screening(spark, f"{scratch}/store").collect()}
    assert found == {"u1": (2, True), "u2": (2, True)}
    assert sorted(r.kafka_offset for r in jobs.read_admitted_clicks(spark, f"{scratch}/store").collect()) == [0, 1, 2, 4]


def test_offsets_out_of_order_count_once_without_engine_state(spark, scratch):
    t = 1740960000
    query = _in_two_batches(spark, scratch, jobs.start_increment_stream, [(t, "u", 5), (t, "u", 9), (t, "u", 6)],
                            [(t, "u", 1), (t, "u", 9), (t, "u", 7), (t, "u", 5)])
    assert jobs.read_increment_totals(spark, f"{scratch}/store").first().click_count == 5
    assert not query.lastProgress or not query.lastProgress["stateOperators"]
    ranges = jobs.offsets_store(f"{scratch}/store", "ad_click_increments_day").view(spark).first().ranges
    assert [tuple(r) for r in ranges] == [(1, 1), (5, 7), (9, 9)]


def test_watermark_drops_clicks_that_come_too_late(spark, scratch):
    day, t = 86_400, 1740960000
    _in_two_batches(spark, scratch, jobs.start_watermarked_daily_totals_stream, [(t, "u", 0), (t + 5 * day, "u", 1)],
                    [(t, "u", 2), (t + 5 * day, "u", 3)])
    found = jobs.read_watermarked_daily_totals(spark, f"{scratch}/store").collect()
    assert sorted(r.click_count for r in found) == [1, 2]


def test_trend_emits_changed_windows_in_order(spark, scratch):
    t, emitted = 1740960000, []
    _in_two_batches(spark, scratch, jobs.start_trend_stream, [(t + 11, "u", 0), (t, "u", 1)], [(t + 100, "u", 2)],
                    emit=lambda rows, batch_id: emitted.append(rows.collect()))
    keys = [[(r.window_start.timestamp() - t, r.bucket_start.timestamp() - t) for r in rows] for rows in emitted if rows]
    assert keys[0] == sorted([(s, b) for b in (0, 10) for s in range(b - 50, b + 1, 10)])
    assert keys[1] == [(s, 100) for s in range(50, 101, 10)]
