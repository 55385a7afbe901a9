"""Structured Streaming jobs over the click topic.

Every job reads raw messages with the declared schema, parses them with the same column
expressions as the batch jobs, drops replayed offsets, and writes through
``foreachBatch`` into a :class:`~shopflow.streaming.store.BatchStore`, where a replayed
batch overwrites itself. Each query has its own checkpoint, so a restart resumes from its offsets.

Counts live in the stores: each batch adds its increments, and totals are read back for the
keys that it touched. Replayed offsets count once, by the offset ranges seen per topic
partition, a few rows in all. So these streams hold no engine state, however long they run.
Only the watermarked totals are counted by the engine, whose watermark bounds their state.

The final content of every store is independent of batch boundaries, restarts and
replays, and equals the batch job of the same name over the same messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import (
    bucket_start_of_millis, click_reject_reason, parse_click_columns, second_of_millis)
from shopflow.plans.ads import (
    CLICK_COLUMNS, DEFAULT_THRESHOLD, MESSAGE_KEY, rank_ads, top_ads_json, window_starts,
    with_window_end)
from shopflow.session import new_run_dir
from shopflow.sources import read_ad_click_log, stream_ad_click_log
from shopflow.streaming.store import BatchStore, restrict_to

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
TREND_TRIGGER = {"processingTime": "10 seconds"}

Trigger = dict[str, object]


def valid_clicks(raw: DataFrame) -> DataFrame:
    """The typed clicks of raw messages, replays included."""
    return (raw.where(click_reject_reason("value").isNull())
            .select("kafka_partition", "kafka_offset", *parse_click_columns("value"), "arrival_time")
            .select(*CLICK_COLUMNS))


def _start(df: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: Trigger | None, output_mode: str = "update") -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .foreachBatch(handler)
            .start())


def apply_batch(store: BatchStore, df: DataFrame, batch_id: int) -> None:
    """Apply one batch of the running query to ``store``."""
    store.write(df, batch_id, df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))


def touched_days(batch: DataFrame, most: int = 400) -> Column | None:
    """A filter on the days of a micro-batch, so that only those partitions of a store are
    read; none if broken clocks spread the batch over more than ``most`` days."""
    days = [r.day for r in batch.select("day").distinct().limit(most + 1).collect()]
    return F.col("day").isin(days) if len(days) <= most else None


# Offsets seen --------------------------------------------------------------------------

#: Offsets in a row of one topic partition that are kept and worked on together.
OFFSETS_PER_BLOCK = 1_000_000
OFFSETS_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("block", T.LongType()),
    T.StructField("ranges", T.ArrayType(T.StructType([
        T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])))])
BLOCK_KEY = ("kafka_partition", "block")


def offsets_store(root: str, name: str) -> BatchStore:
    return BatchStore(f"{root}/{name}_offsets", OFFSETS_SCHEMA, BLOCK_KEY, "latest")


def _with_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK))


def _seen_ranges(store: BatchStore, spark: SparkSession, batch_id: int) -> DataFrame:
    return (store.view(spark, before_batch=batch_id).select(*BLOCK_KEY, F.explode("ranges").alias("seen"))
            .select(*BLOCK_KEY, "seen.first", "seen.last"))


def unseen_messages(batch: DataFrame, store: BatchStore, batch_id: int) -> DataFrame:
    """The messages of a batch that no earlier batch held, each once, however late."""
    new, seen = _with_block(batch.dropDuplicates(MESSAGE_KEY)).alias("new"), _seen_ranges(store, batch.sparkSession, batch_id).alias("seen")
    same = [F.col(f"new.{c}") == F.col(f"seen.{c}") for c in BLOCK_KEY]
    return new.join(seen, same[0] & same[1] & F.col("kafka_offset").between(F.col("first"), F.col("last")), "left_anti").drop("block")


def ranges_with(batch: DataFrame, store: BatchStore, batch_id: int) -> DataFrame:
    """The offset ranges seen after a batch, joined where they touch, of the blocks that it
    touches. Malformed messages count too, so that a block read without gaps is one range. No
    task sorts more than a block of offsets."""
    offset = F.col("kafka_offset")
    new = _with_block(batch).select(*BLOCK_KEY, offset.alias("first"), offset.alias("last")).distinct()
    ranges = new.union(restrict_to(_seen_ranges(store, batch.sparkSession, batch_id), new, [*BLOCK_KEY]))
    by_first = Window.partitionBy(*BLOCK_KEY).orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
    return (ranges.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_first))
            .groupBy(*BLOCK_KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*BLOCK_KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges")))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


DAY_KEY = [("day", T.DateType()), ("area", T.StringType()), ("city", T.StringType()),
           ("ad_id", T.StringType())]
TOTALS_SCHEMA = _schema(*DAY_KEY, ("click_count", T.LongType()))
USER_AD_SCHEMA = _schema(("day", T.DateType()), ("ad_id", T.StringType()),
                         ("user_id", T.StringType()), ("click_count", T.LongType()))
USERS_SCHEMA = _schema(("user_id", T.StringType()))
ADS_JSON_SCHEMA = _schema(("day", T.DateType()), ("area", T.StringType()), ("ads", T.StringType()))
_CLICK_TYPES = {"kafka_partition": T.IntegerType(), "kafka_offset": T.LongType(), "ts": T.TimestampType(),
                "day": T.DateType(), "arrival_time": T.TimestampType()}
CLICKS_SCHEMA = _schema(*((c, _CLICK_TYPES.get(c, T.StringType())) for c in CLICK_COLUMNS))
REJECTS_SCHEMA = _schema(("kafka_partition", T.IntegerType()), ("kafka_offset", T.LongType()),
                         ("value", T.StringType()), ("reason", T.StringType()))
BUCKET_SCHEMA = _schema(("bucket_start", T.TimestampType()), ("click_count", T.LongType()))


# Counting ------------------------------------------------------------------------------

def _start_counting(raw: DataFrame, name: str, store_root: str, checkpoint: str, counters: BatchStore,
                    keys: list[Column | str], trigger: Trigger | None,
                    then: Callable[[DataFrame, int], None] | None = None,
                    admit: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Add each batch's clicks per ``keys`` to ``counters``, then pass these increments on to
    ``then``. ``admit`` may take clicks out before they count."""
    offsets = offsets_store(store_root, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = valid_clicks(unseen_messages(batch, offsets, batch_id))
        if admit:
            clicks = admit(clicks, batch_id)
        increments = clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count")).persist()
        apply_batch(counters, increments, batch_id)
        if then:
            then(increments, batch_id)
        # Last, so that a batch that failed halfway sees the same messages again.
        apply_batch(offsets, ranges_with(batch, offsets, batch_id), batch_id)
        increments.unpersist()

    return _start(raw, name, checkpoint, handle, trigger, "append")


def touched_totals(counters: BatchStore, increments: DataFrame, batch_id: int, keys: list[str]) -> DataFrame:
    """Totals after a batch, for the ``keys`` that it touched; they include the day."""
    stored = counters.view(increments.sparkSession, batch_id + 1, touched_days(increments))
    return restrict_to(stored, increments, keys)


USER_AD_KEYS = ("day", "ad_id", "user_id")
PLACE_KEYS = ("day", "area", "city", "ad_id")


def _user_counters(root: str, name: str) -> BatchStore:
    return BatchStore(f"{root}/{name}", USER_AD_SCHEMA, USER_AD_KEYS, "sum", ("day",))


def _place_counters(root: str, name: str) -> BatchStore:
    return BatchStore(f"{root}/{name}", TOTALS_SCHEMA, PLACE_KEYS, "sum", ("day",))


def _lister(counters: BatchStore, listed: BatchStore, threshold: int) -> Callable[[DataFrame, int], None]:
    """Adds the users to ``listed`` whose count a batch brought to ``threshold``."""
    def add(increments: DataFrame, batch_id: int) -> None:
        totals = touched_totals(counters, increments, batch_id, [*USER_AD_KEYS])
        apply_batch(listed, totals.where(F.col("click_count") >= threshold).select("user_id").distinct(), batch_id)
    return add


# Blacklist -----------------------------------------------------------------------------

def blacklist_store(root: str) -> BatchStore:
    return BatchStore(f"{root}/blacklist", USERS_SCHEMA, mode="set")


def start_blacklist_stream(raw: DataFrame, store_root: str, checkpoint: str,
                           threshold: int = DEFAULT_THRESHOLD, trigger: Trigger | None = None) -> StreamingQuery:
    """Running click counts per (UTC day, ad, user), never expired; every user whose count
    reaches ``threshold`` is added to the blacklist set, where they stay."""
    counters = _user_counters(store_root, "blacklist_counters")
    return _start_counting(raw, "ad_blacklist", store_root, checkpoint, counters, [*USER_AD_KEYS], trigger,
                           then=_lister(counters, blacklist_store(store_root), threshold))


def read_blacklist(spark: SparkSession, store_root: str) -> DataFrame:
    return blacklist_store(store_root).view(spark)


# Running daily totals per place and ad ---------------------------------------------------

def daily_totals_store(root: str) -> BatchStore:
    return BatchStore(f"{root}/daily_totals", TOTALS_SCHEMA, PLACE_KEYS, "latest", ("day",))


def start_daily_totals_stream(raw: DataFrame, store_root: str, checkpoint: str,
                              trigger: Trigger | None = None) -> StreamingQuery:
    """Running totals per (UTC day, area, city, ad), no watermark: late clicks always add
    to their own day. Each batch upserts the totals it changed into the serving store."""
    counters, served = _place_counters(store_root, "daily_counters"), daily_totals_store(store_root)

    def serve(increments: DataFrame, batch_id: int) -> None:
        apply_batch(served, touched_totals(counters, increments, batch_id, [*PLACE_KEYS]), batch_id)

    return _start_counting(raw, "ad_click_daily_totals", store_root, checkpoint, counters, [*PLACE_KEYS], trigger, then=serve)


def read_daily_totals(spark: SparkSession, store_root: str) -> DataFrame:
    return daily_totals_store(store_root).view(spark)


def start_watermarked_daily_totals_stream(raw: DataFrame, store_root: str, checkpoint: str,
                                          lateness: str = "2 hours",
                                          trigger: Trigger | None = None) -> StreamingQuery:
    """Daily totals whose state is bounded by an event-time watermark: a day's counts are
    dropped from state once the watermark passes the day's end, and clicks later than
    ``lateness`` behind the latest event time are dropped rather than counted."""
    # One watermark on the click's time bounds both the offsets and the counts kept.
    clicks = valid_clicks(raw).withWatermark("ts", lateness).dropDuplicates([*MESSAGE_KEY, "ts"])
    counts = (clicks.groupBy(F.window("ts", "1 day").alias("w"), "area", "city", "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / F.lit(86_400))
                                            .cast("int")).alias("day"),
                      "area", "city", "ad_id", "click_count"))
    store = watermarked_totals_store(store_root)
    return _start(counts, "ad_click_daily_totals_watermarked", checkpoint,
                  lambda batch, batch_id: apply_batch(store, batch, batch_id), trigger)


def watermarked_totals_store(root: str) -> BatchStore:
    return BatchStore(f"{root}/daily_totals_watermarked", TOTALS_SCHEMA, PLACE_KEYS, "latest", ("day",))


def read_watermarked_daily_totals(spark: SparkSession, store_root: str) -> DataFrame:
    return watermarked_totals_store(store_root).view(spark)


# Increments ----------------------------------------------------------------------------

SECOND_TOTALS_SCHEMA = _schema(("second", T.TimestampType()), *DAY_KEY[1:],
                               ("click_count", T.LongType()))


def increments_store(root: str, grain: str = "day") -> BatchStore:
    if grain == "day":
        return _place_counters(root, "increments")
    if grain == "second":
        return BatchStore(f"{root}/increments_per_second", SECOND_TOTALS_SCHEMA,
                          ("second",) + PLACE_KEYS[1:], "sum")
    raise ValueError("grain is 'day' or 'second'")


def start_increment_stream(raw: DataFrame, store_root: str, checkpoint: str,
                           grain: str = "day", trigger: Trigger | None = None) -> StreamingQuery:
    """Each batch's clicks per (period, area, city, ad) are added to durable counters. The
    period is the UTC day, or with ``grain="second"`` the second, as counters keyed without
    a day pattern are."""
    period = "day" if grain == "day" else second_of_millis(F.unix_millis("ts")).alias("second")
    return _start_counting(raw, f"ad_click_increments_{grain}", store_root, checkpoint, increments_store(store_root, grain),
                           [period, *PLACE_KEYS[1:]], trigger)


def read_increment_totals(spark: SparkSession, store_root: str, grain: str = "day") -> DataFrame:
    return increments_store(store_root, grain).view(spark)


def show_batch(rows: DataFrame, batch_id: int, n: int = 20) -> None:
    """Print the first rows of an emitted batch, as a console sink would."""
    print(f"batch {batch_id}")
    rows.show(n, truncate=False)


# Screening against the blacklist with durable counters --------------------------------

def screening_stores(root: str) -> tuple[BatchStore, BatchStore]:
    return (_user_counters(root, "screening_counters"), BatchStore(f"{root}/screening_blacklist", USERS_SCHEMA, mode="set"))


def start_screening_stream(raw: DataFrame, store_root: str, checkpoint: str,
                           threshold: int = DEFAULT_THRESHOLD, trigger: Trigger | None = None) -> StreamingQuery:
    """Per batch: drop clicks of users listed by earlier batches, store the admitted clicks,
    add them to durable (day, ad, user) counters, and list users whose counter reaches
    ``threshold``. A user is screened from the batch after the one that lists them, so
    counters depend on batch boundaries while the list itself does not."""
    counters, listed = screening_stores(store_root)
    kept = admitted_store(store_root)

    def admit(clicks: DataFrame, batch_id: int) -> DataFrame:
        admitted = clicks.join(listed.view(clicks.sparkSession, batch_id), "user_id", "left_anti")
        apply_batch(kept, admitted, batch_id)
        return admitted

    return _start_counting(raw, "ad_click_screening", store_root, checkpoint, counters, [*USER_AD_KEYS], trigger,
                           then=_lister(counters, listed, threshold), admit=admit)


def admitted_store(root: str) -> BatchStore:
    return BatchStore(f"{root}/screening_admitted", CLICKS_SCHEMA, mode="log", partition_by=("day",))


def read_admitted_clicks(spark: SparkSession, store_root: str) -> DataFrame:
    """The clicks that screening let through."""
    return admitted_store(store_root).view(spark)


def read_screening(spark: SparkSession, store_root: str) -> DataFrame:
    """Counter totals per (day, ad, user), each flagged when its user is listed."""
    counters, listed = screening_stores(store_root)
    users = listed.view(spark).withColumn("listed", F.lit(True))
    return (counters.view(spark)
            .join(users, "user_id", "left")
            .select("day", "ad_id", "user_id", "click_count",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


# Top ads per area, served as JSON ------------------------------------------------------

def top_ads_stores(root: str) -> tuple[BatchStore, BatchStore]:
    return (_place_counters(root, "top_ads_counters"),
            BatchStore(f"{root}/top_ads_served", ADS_JSON_SCHEMA, ("day", "area"), "latest", ("day",)))


def start_top_ads_stream(raw: DataFrame, store_root: str, checkpoint: str, n: int = 3,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Running totals per (day, area, city, ad); every (day, area) that a batch touched is
    re-ranked over its full stored totals and its JSON list replaced. A batch holds only
    changed keys, so ranking the batch alone would be wrong."""
    counters, served = top_ads_stores(store_root)

    def rank(increments: DataFrame, batch_id: int) -> None:
        per_ad = (touched_totals(counters, increments, batch_id, ["day", "area"])
                  .groupBy("day", "area", "ad_id").agg(F.sum("click_count").alias("click_count")))
        apply_batch(served, top_ads_json(rank_ads(per_ad, n)), batch_id)

    return _start_counting(raw, "top3_ads_per_area", store_root, checkpoint, counters, [*PLACE_KEYS], trigger, then=rank)


def read_top_ads(spark: SparkSession, store_root: str) -> DataFrame:
    return top_ads_stores(store_root)[1].view(spark)


# Sliding click trend -------------------------------------------------------------------

def trend_store(root: str) -> BatchStore:
    return BatchStore(f"{root}/trend_buckets", BUCKET_SCHEMA, ("bucket_start",), "sum")


def trend_rows(buckets: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
               bucket_seconds: int = 10) -> DataFrame:
    """Bucket counts fanned out to every window that contains the bucket."""
    starts = window_starts(F.unix_seconds("bucket_start"), window_seconds, slide_seconds,
                            bucket_seconds)
    fanned = buckets.select(F.explode(starts).alias("_ws"), "bucket_start", "click_count")
    return with_window_end(fanned, window_seconds)


SLIDE_BUCKET_SCHEMA = _schema(("slide_start", T.TimestampType()),
                              ("bucket_start", T.TimestampType()), ("click_count", T.LongType()))


def arrival_trend_store(root: str) -> BatchStore:
    return BatchStore(f"{root}/trend_arrival_slides", SLIDE_BUCKET_SCHEMA,
                      ("slide_start", "bucket_start"), "sum")


def arrival_trend_rows(slides: DataFrame, window_seconds: int = 60,
                       slide_seconds: int = 10) -> DataFrame:
    """Counts per (arrival slide, event bucket) summed into every arrival window that
    contains the slide."""
    starts = window_starts(F.unix_seconds("slide_start"), window_seconds, slide_seconds,
                           slide_seconds)
    fanned = slides.select(F.explode(starts).alias("_ws"), "bucket_start", "click_count")
    summed = fanned.groupBy("_ws", "bucket_start").agg(F.sum("click_count").alias("click_count"))
    return with_window_end(summed, window_seconds)


def start_trend_stream(raw: DataFrame, store_root: str, checkpoint: str,
                       window_seconds: int = 60, slide_seconds: int = 10,
                       bucket_seconds: int = 10, window_col: str = "ts",
                       trigger: Trigger | None = None,
                       emit: Callable[[DataFrame, int], None] = show_batch) -> StreamingQuery:
    """Every trigger (10 s by default), the windows of the last minute with their 10 s
    event-time buckets; ``emit`` receives each batch's changed windows, buckets
    ascending, and prints them by default.

    With ``window_col="ts"`` windows follow event time: the store keeps one count per
    bucket, not one per window. With ``window_col="arrival_time"`` windows follow arrival
    time while buckets still follow event time, the literal reading of the trend: the
    store keeps one count per (arrival slide, event bucket), and windows sum their
    slides."""
    if window_col not in ("ts", "arrival_time"):
        raise ValueError("window_col is 'ts' or 'arrival_time'")
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    bucket = bucket_start_of_millis(F.unix_millis("ts"), bucket_seconds).alias("bucket_start")
    if window_col == "ts":
        keys, store = [bucket], trend_store(store_root)
    else:
        slide = F.timestamp_seconds(
            F.floor(F.unix_micros("arrival_time") / F.lit(slide_seconds * 1_000_000))
            * F.lit(slide_seconds)).alias("slide_start")
        keys, store = [slide, bucket], arrival_trend_store(store_root)

    def report(increments: DataFrame, batch_id: int) -> None:
        spark, at = increments.sparkSession, "bucket_start" if window_col == "ts" else "slide_start"
        seconds = F.unix_seconds(at)
        low, high = increments.agg(F.min(seconds), F.max(seconds)).first()
        if low is None:
            return
        near = F.col(at).between(F.timestamp_seconds(F.lit(low - window_seconds)), F.timestamp_seconds(F.lit(high + window_seconds)))
        stored = store.view(spark, batch_id + 1, near)
        if window_col == "ts":
            rows = trend_rows(restrict_to(stored, increments, ["bucket_start"]), window_seconds, slide_seconds, bucket_seconds)
        else:
            # A changed slide changes the sums of its windows, which also hold slides that
            # this batch did not touch.
            changed = arrival_trend_rows(increments, window_seconds, slide_seconds)
            rows = restrict_to(arrival_trend_rows(stored, window_seconds, slide_seconds), changed, ["window_start"])
        emit(rows.orderBy("window_start", "bucket_start"), batch_id)

    return _start_counting(raw, f"ad_click_trend_{window_col}", store_root, checkpoint, store, keys,
                           trigger or TREND_TRIGGER, then=report)


def read_trend(spark: SparkSession, store_root: str, window_seconds: int = 60,
               slide_seconds: int = 10, bucket_seconds: int = 10,
               window_col: str = "ts") -> DataFrame:
    if window_col == "arrival_time":
        return arrival_trend_rows(arrival_trend_store(store_root).view(spark), window_seconds,
                                  slide_seconds)
    buckets = trend_store(store_root).view(spark)
    return trend_rows(buckets, window_seconds, slide_seconds, bucket_seconds)


# Ingestion of the click topic into a day-partitioned table -----------------------------

def ingest_stores(root: str) -> tuple[BatchStore, BatchStore]:
    return (BatchStore(f"{root}/clicks", CLICKS_SCHEMA, mode="log", partition_by=("day",)),
            BatchStore(f"{root}/click_rejects", REJECTS_SCHEMA, mode="log"))


def start_click_ingest(raw: DataFrame, store_root: str, checkpoint: str,
                       trigger: Trigger | None = None) -> StreamingQuery:
    """Typed clicks into a table partitioned by UTC day, and malformed messages with their
    reason into a quarantine. A batch writes about one file per day, and merging batches
    joins these into larger ones; a restart neither loses nor repeats messages."""
    (clicks, rejects), offsets = ingest_stores(store_root), offsets_store(store_root, "click_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = unseen_messages(batch, offsets, batch_id).persist()
        apply_batch(clicks, valid_clicks(new), batch_id)
        apply_batch(rejects, new.withColumn("reason", click_reject_reason("value")).where("reason is not null"), batch_id)
        apply_batch(offsets, ranges_with(batch, offsets, batch_id), batch_id)
        new.unpersist()

    return _start(raw, "click_ingest", checkpoint, handle, trigger, "append")


def read_ingested_clicks(spark: SparkSession, store_root: str) -> DataFrame:
    return ingest_stores(store_root)[0].view(spark)


def read_ingest_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    return ingest_stores(store_root)[1].view(spark)


# Jobs over a data root: each runs its stream over the click log in the root until no
# input is left, then returns the store's final content. ----------------------------------

_AVAILABLE_NOW: Trigger = {"availableNow": True}


def _run(spark: SparkSession, root: str, job: str,
         start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    run = new_run_dir(spark, job)
    raw = stream_ad_click_log(spark, root, glob="ad_click_log.parquet")
    start(raw, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return run


def _replay(spark: SparkSession, root: str, job: str, start: Callable[[DataFrame, str, str], StreamingQuery],
            slices: int = 3) -> str:
    """As ``_run``, but the log comes in as slices of arrival time, and the stream restarts
    from its checkpoint for each: for streams whose batches build on earlier ones."""
    run = new_run_dir(spark, job)
    log = read_ad_click_log(spark, root)
    arrived = F.unix_micros("arrival_time")
    low, high = log.agg(F.min(arrived), F.max(arrived)).first()
    part = F.floor((arrived - F.lit(low or 0)) * slices / F.lit((high or 0) - (low or 0) + 1))
    for i in range(slices):
        log.where(part == i).write.mode("append").parquet(f"{run}/in")
        start(stream_ad_click_log(spark, f"{run}/in"), f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return run


def ad_blacklist_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "ad_blacklist_stream",
               lambda raw, store, ck: start_blacklist_stream(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_blacklist(spark, f"{run}/store")


def ad_click_daily_totals_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "ad_click_daily_totals_stream",
               lambda raw, store, ck: start_daily_totals_stream(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_daily_totals(spark, f"{run}/store")


def ad_click_daily_totals_watermarked_job(spark: SparkSession, root: str) -> DataFrame:
    run = _replay(spark, root, "ad_click_daily_totals_watermarked",
               lambda raw, store, ck: start_watermarked_daily_totals_stream(
                   raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_watermarked_daily_totals(spark, f"{run}/store")


def ad_click_increment_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "ad_click_increment_stream",
               lambda raw, store, ck: start_increment_stream(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_increment_totals(spark, f"{run}/store")


def ad_click_screening_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _replay(spark, root, "ad_click_screening_stream",
               lambda raw, store, ck: start_screening_stream(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_screening(spark, f"{run}/store")


def top3_ads_per_area_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "top3_ads_per_area_stream",
               lambda raw, store, ck: start_top_ads_stream(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_top_ads(spark, f"{run}/store")


def ad_click_trend_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "ad_click_trend_stream",
               lambda raw, store, ck: start_trend_stream(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_trend(spark, f"{run}/store")


def ad_click_trend_by_arrival_stream_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "ad_click_trend_by_arrival_stream",
               lambda raw, store, ck: start_trend_stream(raw, store, ck, window_col="arrival_time",
                                                         trigger=_AVAILABLE_NOW))
    return read_trend(spark, f"{run}/store", window_col="arrival_time")


def ingest_ad_click_log_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the click log under ``root``; returns the quarantined messages as written."""
    run = _run(spark, root, "ingest_ad_click_log_rejects",
               lambda raw, store, ck: start_click_ingest(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_ingest_rejects(spark, f"{run}/store")


def ingest_ad_click_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the click log under ``root``; returns the typed clicks table as written."""
    run = _run(spark, root, "ingest_ad_click_log",
               lambda raw, store, ck: start_click_ingest(raw, store, ck, trigger=_AVAILABLE_NOW))
    return read_ingested_clicks(spark, f"{run}/store")
