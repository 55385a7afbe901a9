"""The join of the live click and action streams, over restarts, replays and late sides."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.sources import read_ad_click_log, read_user_visit_action, stream_ad_click_log
from shopflow.streaming import followups
from tests.conftest import assert_same_rows
from tests.test_hand_worked import action_log, click_log

NOON = 1_740_830_400_000  # 2025-03-01 12:00:00 UTC


def _run(spark, folder: str, **kwargs) -> list[tuple]:
    """One start of the stream over the files there are; returns all pairs written so far."""
    followups.start_followup_stream(
        stream_ad_click_log(spark, f"{folder}/clicks"), followups.stream_user_visit_action(spark, f"{folder}/actions"),
        f"{folder}/pairs", f"{folder}/checkpoint", trigger={"availableNow": True}, **kwargs).awaitTermination()
    return followups.read_followups(spark, f"{folder}/pairs").collect()


def test_pairs_by_hand(spark):
    clicks = click_log(spark, f"{NOON} n c 1 ad", f"{NOON + 600_000} n c 1 other", f"{NOON + 500} n c 2 half", "broken")
    actions = action_log(spark, *({"at": at} for at in ("11:59:59", "12:00:00", "12:30:00", "12:30:01", "12:40:01")),
                         {"at": "12:00:00", "user_id": 2}, {"at": "12:30:00", "user_id": 2})
    found = {(r.ad_id, r.seq) for r in followups.click_followups(clicks, actions).collect()}
    assert found == {("ad", 1), ("ad", 2), ("other", 2), ("other", 3), ("half", 6)}


def test_late_sides_restarts_and_replays_lose_and_repeat_nothing(spark, data_dir, scratch):
    clicks, actions = read_ad_click_log(spark, f"{data_dir}/odd"), read_user_visit_action(spark, f"{data_dir}/odd")
    third = F.pmod(F.xxhash64("kafka_offset"), F.lit(3))
    # All actions come between the clicks; then some of both are read again.
    clicks.where(third == 0).write.parquet(f"{scratch}/clicks/1")
    actions.limit(0).write.parquet(f"{scratch}/actions/1")
    for folder in ("clicks", "actions"):
        spark.read.parquet(f"{scratch}/{folder}/1").write.mode("append").parquet(f"{scratch}/in/{folder}")
    run = f"{scratch}/in"
    assert _run(spark, run) == []
    actions.write.mode("append").parquet(f"{run}/actions")
    _run(spark, run)
    clicks.where(third != 0).write.mode("append").parquet(f"{run}/clicks")
    _run(spark, run)
    clicks.where(third == 1).write.mode("append").parquet(f"{run}/clicks")
    actions.limit(500).write.mode("append").parquet(f"{run}/actions")
    found = _run(spark, run)
    assert len(found) > 100
    assert_same_rows(found, followups.click_followups(clicks, actions).collect())


def test_lateness_bounds_what_is_kept(spark, scratch):
    """A click that comes hours after its action finds it only while rows are kept."""
    for lateness, expected in ((None, {("late", 0)}), ("1 hour", set())):
        run = f"{scratch}/{lateness}"
        action_log(spark, {"at": "12:00:10"}, {"at": "20:00:00", "user_id": 3}).write.parquet(f"{run}/actions")
        click_log(spark, f"{NOON + 28_800_000} n c 4 on time").write.parquet(f"{run}/clicks")
        _run(spark, run, lateness=lateness)
        more = click_log(spark, "", f"{NOON} n c 1 late")
        more.where("kafka_offset = 1").write.mode("append").parquet(f"{run}/clicks")
        assert {(r.ad_id, r.seq) for r in _run(spark, run, lateness=lateness)} == expected
