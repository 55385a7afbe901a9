"""Column expressions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.plans.ads import parse_clicks
from shopflow.schemas import AD_CLICK_LOG
from shopflow.sources import kafka_messages

from shopflow.functions import (
    bucket_start_of_millis, click_reject_reason, format_click_line, parse_click_columns,
    parse_id_list, ranked_pairs_json, strict_date, strict_utc_timestamp, utc_day_of_millis)


def test_strict_time_accepts_only_real_padded_times(spark):
    cases = {
        "2025-03-01 10:00:00": dt.datetime(2025, 3, 1, 10, 0, 0),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-30 10:00:00": None, "2025-03-01 25:61:00": None, "2025-03-01 23:59:60": None,
        "2025-03-01T10:00:00": None, "2025-3-1 1:2:3": None, " 2025-03-01 10:00:00": None,
        "2025-03-01 10:00:00 ": None, "2025-03-01  10:00:00": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", strict_utc_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_strict_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.createDataFrame([("2025-03-01 00:30:00",)], "s string") \
            .select(F.unix_seconds(strict_utc_timestamp("s")).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.u == int(dt.datetime(2025, 3, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())


def test_strict_date(spark):
    cases = {"2025-03-14": dt.date(2025, 3, 14), "2025-02-30": None, "03/14/2025": None,
             "": None, "2025-3-14": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.d for r in df.select("s", strict_date("s").alias("d")).collect()} == cases


def test_id_lists(spark):
    cases = {"7,8,8": [7, 8, 8], "5,7,": [5, 7], "55, 29, 44": [55, 29, 44],
             "35,x,41": [35, 41], "": [], ",,": [], None: None, "9": [9], " 3 ,4": [3, 4],
             "1.5,2": [2], "-3,+4,5": [-3, 4, 5], "- 3,4": [4], "99999999999999999999,1": [1]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ids for r in df.select("s", parse_id_list("s").alias("ids")).collect()}
    assert got == cases


def test_click_line_reasons(spark):
    cases = {
        "1709251200000 north n1 u1 a": None,
        "1709251200000 north n1 u1 a ": None,
        "1709251200000 north n1 u1 a mobile": None,
        "": "too_few_fields", None: "too_few_fields",
        "1709251200000 north": "too_few_fields",
        "x north n1 u1 a": "bad_time",
        "1709251200000000000 north n1 u1 a": "bad_time",
        "-1 north n1 u1 a": "bad_time",
        "1709251200000  north n1 u1 a": "empty_field",
        " 1709251200000 north n1 u1 a": "bad_time",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.reason for r in df.select("v", click_reject_reason("v").alias("reason")).collect()}
    assert got == cases


def test_click_line_round_trip(spark):
    df = spark.createDataFrame([("1709251212345 north n1 u1 a extra",), ("0007 s c u d",)], "v string")
    parsed = df.select(*parse_click_columns("v"))
    lines = parsed.select(format_click_line().alias("v"))
    again = lines.select(*parse_click_columns("v"))
    assert sorted(r.v for r in lines.collect()) == ["1709251212345 north n1 u1 a", "7 s c u d"]
    assert sorted(again.collect()) == sorted(parsed.collect())
    first = parsed.where(F.col("area") == "north").first()
    assert first.day == dt.date(2024, 3, 1)
    assert first.ts == dt.datetime(2024, 3, 1, 0, 0, 12, 345000)


def test_day_and_bucket_of_millis(spark):
    df = spark.createDataFrame([(86_399_999,), (86_400_000,), (19_999,)], "ms bigint")
    rows = df.select(utc_day_of_millis("ms").alias("d"),
                     bucket_start_of_millis("ms", 10).alias("b")).collect()
    assert [r.d for r in rows] == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 1)]
    assert rows[2].b == dt.datetime(1970, 1, 1, 0, 0, 10)


def test_ranked_pairs_json_keeps_repeated_keys(spark):
    df = spark.createDataFrame([(1, 'b', 3), (2, 'a', 2), (3, 'a', 2), (4, 'q"', 1)],
                               "r int, k string, n bigint")
    assert df.agg(ranked_pairs_json("r", "k", "n").alias("j")).first().j == \
        '[{"b":3},{"a":2},{"a":2},{"q\\"":1}]'


def test_kafka_records_take_the_raw_message_shape(spark):
    records = spark.createDataFrame(
        [(b"k", bytearray(b"1709251201000 north n1 u1 a"), "clicks", 3, 42,
          dt.datetime(2024, 3, 1, 0, 0, 2), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    messages = kafka_messages(records)
    assert messages.schema == AD_CLICK_LOG
    click = parse_clicks(messages).first()
    assert (click.kafka_partition, click.kafka_offset, click.ad_id) == (3, 42, "a")
