"""Active users of any span of days, from one small summary per day.

A day's summary is a theta sketch of its users: a sample by hash whose size does not grow with the
users, and which merges with others without counting anyone twice. Merged again over 2, 4, 8, ...
days, two summaries cover any span, so an answer never needs more than four of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.plans.audience import distinct_user_days
from shopflow.session import stored
from shopflow.sources import read_user_activity

#: Binary logarithm of the users a summary keeps: a standard error of 0.8%, so 5% is six of them.
SUMMARY_SIZE = 14


def daily_user_summaries(activity: DataFrame) -> DataFrame:
    """(day, users): a mergeable summary of each valid day's users."""
    return distinct_user_days(activity).groupBy("day").agg(F.theta_sketch_agg("user_id", SUMMARY_SIZE).alias("users"))


def _merged(summaries: DataFrame) -> DataFrame:
    """Summaries of the 2 ** ``power`` days from each day on."""
    low, high = summaries.agg(F.min("day"), F.max("day")).first()
    days = (high - low).days + 1 if low else 0
    found = level = summaries.select(F.lit(0).alias("power"), "day", "users")
    for power in range(1, days.bit_length()):
        earlier = F.explode(F.array("day", F.date_sub("day", 2 ** (power - 1)))).alias("day")
        level = (level.select(earlier, "users").groupBy("day").agg(F.theta_union_agg("users", SUMMARY_SIZE).alias("users"))
                 .select(F.lit(power).alias("power"), "day", "users"))
        found = found.union(level)
    return stored(found, "merged-user-summaries")


def active_users_by_span(summaries: DataFrame) -> DataFrame:
    """For every two days with a summary, first to last, about how many distinct users were active
    in that span, and how many of them also were in the equally long span just before it."""
    days = summaries.agg(F.array_sort(F.collect_list("day")).alias("days"))  # one date per day of the log
    spans = (days.select("days", F.posexplode("days").alias("i", "first_day"))
             .select("first_day", F.explode(F.slice("days", F.col("i") + 1, F.size("days"))).alias("last_day"))
             .withColumn("length", F.date_diff("last_day", "first_day") + 1)
             .withColumn("power", F.length(F.bin("length")) - 1)
             .withColumn("covered", F.pow(F.lit(2), "power").cast("int")))
    # The two summaries that cover the span, and those that cover the one before it.
    begins = F.array(*(F.struct(F.lit(now).alias("now"), day.alias("day")) for now, day in (
        (True, F.col("first_day")), (True, F.date_sub("last_day", F.col("covered") - 1)),
        (False, F.date_sub("first_day", F.col("length"))), (False, F.date_sub("first_day", F.col("covered"))))))
    parts = spans.select("first_day", "last_day", "power", F.explode(F.array_distinct(begins)).alias("part")).select("*", "part.*")

    def merged(now: bool):
        return F.theta_union_agg(F.when(F.col("now") == now, F.col("users")), SUMMARY_SIZE)
    both = (parts.join(_merged(summaries), ["power", "day"]).groupBy("first_day", "last_day")
            .agg(merged(True).alias("users"), merged(False).alias("before")))
    return both.select("first_day", "last_day", F.theta_sketch_estimate("users").cast("double").alias("active_users"),
                       F.theta_sketch_estimate(F.theta_intersection("users", "before")).cast("double").alias("returning_users"))


def active_users_by_span_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per day, then answer every span from these."""
    return active_users_by_span(stored(daily_user_summaries(read_user_activity(spark, root)), "daily-user-summaries"))
