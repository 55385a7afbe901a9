"""Shop visitors and active users.

Visits: one row per visit of a user to a shop; rows without a user or shop are ignored
and strings compare exactly. Activity: one row per recorded activity of a user on a day;
only days of exactly 'yyyy-MM-dd' naming a real date count as days, while ages count
from every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopflow.functions import strict_date
from shopflow.operators import next_active_day, top_n_per_group
from shopflow.sources import read_shop_visit, read_user_activity

# Relative standard error of the approximate visitor count: 1%, so that a 5% error is a
# five-sigma event.
APPROX_RSD = 0.01


def clean_visits(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("user_id").isNotNull() & F.col("shop").isNotNull()
                        & (F.col("shop") != F.lit("")))


def shop_unique_visitors(visits: DataFrame) -> DataFrame:
    """Distinct visitors per shop, exact. Spark plans the distinct count as a
    (shop, user) aggregate followed by a per-shop count, both combined map-side, so a shop
    with a large share of visits is not gathered in one task."""
    return (clean_visits(visits).groupBy("shop")
            .agg(F.count_distinct("user_id").alias("visitor_count")))


def shop_unique_visitors_approx(visits: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Distinct visitors per shop estimated with HyperLogLog++ sketches merged across
    tasks; repeated visits never raise the estimate."""
    return (clean_visits(visits).groupBy("shop")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("approx_visitor_count")))


def shop_user_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per (shop, user); repeated rows are repeated visits."""
    return (clean_visits(visits).groupBy("shop", "user_id")
            .agg(F.count(F.lit(1)).alias("visit_count")))


def shop_top_visitors(visits: DataFrame, n: int = 3) -> DataFrame:
    """Each shop's ``n`` most frequent visitors, ties by user id; rank 1..n."""
    return (top_n_per_group(shop_user_visit_counts(visits), ["shop"],
                            [F.desc("visit_count"), F.asc("user_id")], n)
            .select("shop", "user_id", "visit_count", F.col("rank").cast("int")))


def user_max_age(activity: DataFrame) -> DataFrame:
    """Each user's highest recorded age (rows without an age ignored)."""
    return (activity.where(F.col("age").isNotNull()).groupBy("user_id")
            .agg(F.max("age").alias("max_age")))


def age_summary(max_ages: DataFrame, truncate: bool = False) -> DataFrame:
    """One row: number of users and the mean of their ages; (0, null) for no users.
    ``truncate`` rounds the mean down to a whole number, as integer division would."""
    mean = F.avg("max_age")
    if truncate:
        mean = F.floor(F.sum("max_age") / F.count(F.lit(1))).cast("double")
    return max_ages.agg(F.count(F.lit(1)).alias("user_count"), mean.alias("avg_age"))


def user_age_summary(activity: DataFrame, truncate: bool = False) -> DataFrame:
    """Users and their mean age, each counted once at their highest recorded age."""
    return age_summary(user_max_age(activity), truncate)


def distinct_user_days(activity: DataFrame) -> DataFrame:
    """Distinct (user, valid day) pairs."""
    return (activity.select("user_id", strict_date("day").alias("day"))
            .where(F.col("day").isNotNull()).distinct())


def consecutive_active_days(activity: DataFrame) -> DataFrame:
    """Every (user, day) whose next calendar day is also active for the user."""
    days = next_active_day(distinct_user_days(activity))
    return (days.where(F.col("next_day") == F.date_add("day", 1))
            .select("user_id", "day", "next_day"))


def longest_active_streaks(activity: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive active days, the earliest of equally long ones."""
    # Within a run, days and their numbers rise together.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("user_id").orderBy("day")))
    runs = (distinct_user_days(activity).withColumn("run", run).groupBy("user_id", "run")
            .agg(F.count("*").cast("int").alias("streak_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    ranked = top_n_per_group(runs, ["user_id"], [F.desc("streak_days"), F.asc("first_day")], 1)
    return ranked.select("user_id", "streak_days", "first_day", "last_day")


def user_retention_cohorts(activity: DataFrame) -> DataFrame:
    """For each first day of activity and number of days later, how many of the users who
    began on that day are active again, and their share of all who began. One shuffle by
    user; the rest works on counts."""
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (distinct_user_days(activity).withColumn("cohort_day", first)
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
              .agg(F.count("*").alias("active_users")))
    # Everyone is active on their first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_day", "days_later", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def consecutive_days_as_written(activity: DataFrame) -> DataFrame:
    """As written: a user's successive active days pair up when the day of month rises
    by exactly one, whatever the months."""
    days = next_active_day(distinct_user_days(activity))
    return (days.where(F.dayofmonth("next_day") - F.dayofmonth("day") == 1)
            .select("user_id", "day", "next_day"))


def active_user_max_ages(activity: DataFrame) -> DataFrame:
    """Highest age of each active user (active on two consecutive calendar days), ages
    taken from all of the user's rows. One aggregate per (user, day) carries both the day
    and the day's top age, so a single ordering per user answers both questions without a
    join."""
    per_day = (activity.groupBy("user_id", strict_date("day").alias("day"))
               .agg(F.max("age").alias("age")))
    window = Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_first())
    with_next = per_day.withColumn("next_day", F.lead("day").over(window))
    per_user = with_next.groupBy("user_id").agg(
        F.max((F.col("next_day") == F.date_add("day", 1)).cast("int")).alias("active"),
        F.max("age").alias("max_age"))
    return per_user.where((F.col("active") == 1) & F.col("max_age").isNotNull()) \
        .select("user_id", "max_age")


def active_user_age_summary(activity: DataFrame, truncate: bool = False) -> DataFrame:
    """Active users and their mean age."""
    return age_summary(active_user_max_ages(activity), truncate)


# Jobs over a data root -------------------------------------------------------------

def shop_unique_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_unique_visitors(read_shop_visit(spark, root))


def shop_unique_visitors_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_unique_visitors_approx(read_shop_visit(spark, root))


def shop_user_visit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_user_visit_counts(read_shop_visit(spark, root))


def shop_top_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_top_visitors(read_shop_visit(spark, root))


def user_max_age_job(spark: SparkSession, root: str) -> DataFrame:
    return user_max_age(read_user_activity(spark, root))


def user_age_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_age_summary(read_user_activity(spark, root))


def user_age_summary_truncated_job(spark: SparkSession, root: str) -> DataFrame:
    return user_age_summary(read_user_activity(spark, root), truncate=True)


def distinct_user_days_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_user_days(read_user_activity(spark, root))


def consecutive_active_days_job(spark: SparkSession, root: str) -> DataFrame:
    return consecutive_active_days(read_user_activity(spark, root))


def consecutive_days_as_written_job(spark: SparkSession, root: str) -> DataFrame:
    return consecutive_days_as_written(read_user_activity(spark, root))


def active_user_age_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return active_user_age_summary(read_user_activity(spark, root))


def user_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return user_retention_cohorts(read_user_activity(spark, root))


def longest_active_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_active_streaks(read_user_activity(spark, root))
