"""Product analyses over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import top_n_per_group
from shopflow.plans.actions import select_actions
from shopflow.sources import read_city_info, read_product_info, read_user_visit_action


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products of each area, ties by product id, with their names (null
    where the product table has none). Clicks from unknown cities are left out. Clicks are
    counted per city before any join, so the joins see counts only."""
    clicks = (select_actions(actions, ["seq", "city_id", "click_product_id"])
              .where(F.col("click_product_id") != -1)
              .groupBy("city_id", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("click_count")))
    per_area = (clicks.join(cities.select("city_id", "area"), "city_id")
                .groupBy("area", "product_id").agg(F.sum("click_count").alias("click_count")))
    ranked = top_n_per_group(per_area, ["area"], [F.desc("click_count"), F.asc("product_id")], n)
    return (ranked.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("area", "product_id", "product_name", "click_count", F.col("rank").cast("int")))


def product_pair_counts(actions: DataFrame, block: int = 256) -> DataFrame:
    """(a, b, session_count) for every two products a < b clicked in one session: the number of
    sessions that hold both. Actions without a session id are left out.

    A session's distinct products are gathered, at most the catalogue. A session with more than
    ``block`` products, such as a crawler's, is cut into blocks, and every two blocks meet in a row
    of their own, so its pairs are spread over all tasks. Pairs are counted within a task before
    they are shuffled.
    """
    clicks = (select_actions(actions, ["session_id", "click_product_id"], distinct=False)
              .where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1) & F.col("session_id").isNotNull()))
    sessions = (clicks.groupBy("session_id").agg(F.array_sort(F.collect_set("click_product_id")).alias("products"))
                .select("session_id", "products", F.size("products").alias("n")))
    small = sessions.where(F.col("n").between(2, block)).select(F.col("products").alias("left"), F.col("products").alias("right"))
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block).cast("int")),
                      lambda i: F.slice("products", i * block + 1, F.lit(block)))
    # A stated number of partitions: blocks are small, and adaptive execution would join them, but not their pairs.
    tasks = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (sessions.where(F.col("n") > block).select("session_id", cut.alias("blocks"))
             .select("session_id", "blocks", F.posexplode("blocks").alias("i", "left"))
             .select("session_id", "i", "left", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "right"))
             .repartition(tasks, "session_id", "i", "j").select("left", "right"))
    return (small.union(large).select(F.explode("left").alias("a"), "right")
            .select("a", F.explode("right").alias("b")).where("a < b")
            .groupBy("a", "b").agg(F.count("*").alias("session_count")))


def related_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` others that share most sessions with it, ties by product id.
    A product never clicked alongside another gives no row."""
    pairs = product_pair_counts(actions)
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))))
    ranked = top_n_per_group(pairs.select(both.alias("pair"), "session_count").select("pair.*", "session_count"),
                             ["product_id"], [F.desc("session_count"), F.asc("related_product_id")], n)
    return ranked.select("product_id", "related_product_id", "session_count", F.col("rank").cast("int"))


def related_products_job(spark: SparkSession, root: str) -> DataFrame:
    return related_products(read_user_visit_action(spark, root))


def area_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return area_top_products(read_user_visit_action(spark, root), read_city_info(spark, root), read_product_info(spark, root))
