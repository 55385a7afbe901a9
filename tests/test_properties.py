"""Properties over the regular tables: results do not depend on how input rows are
ordered or partitioned, ratios lie in (0, 1], and counts add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.plans import actions, ads, audience, categories, pageflow
from shopflow.plans.actions import valid_actions
from shopflow.sources import read_ad_click_log, read_user_visit_action
from tests.conftest import assert_same_rows


def test_results_ignore_partitioning_and_order(spark, data_dir):
    raw = read_user_visit_action(spark, f"{data_dir}/sf0.01")
    shuffled = raw.repartition(13).orderBy(F.rand(7))
    for fn in (pageflow.page_transition_rates, pageflow.session_page_transitions):
        assert_same_rows(fn(raw).collect(), fn(shuffled).collect())
    assert_same_rows(categories.top_sessions_in_top_categories(raw).collect(),
                     categories.top_sessions_in_top_categories(shuffled.coalesce(1)).collect())


def test_long_sessions_split_into_chunks_give_the_same_result(spark, data_dir):
    raw = read_user_visit_action(spark, f"{data_dir}/sf0.01")
    whole = pageflow.page_transition_rates(raw)
    chunked = pageflow.page_transition_rates(raw, rows_per_chunk=37)
    assert_same_rows(whole.collect(), chunked.collect())


def test_rates_are_shares(spark, data_dir):
    rates = pageflow.page_transition_rates_job(spark, f"{data_dir}/sf0.01")
    assert rates.where((F.col("rate") <= 0) | (F.col("rate") > 1)).count() == 0
    per_page = rates.groupBy("from_page").agg(F.sum("rate").alias("total"))
    assert per_page.where(F.col("total") > 1 + 1e-9).count() == 0


def test_transitions_sum_to_actions_minus_sessions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    transitions = pageflow.session_page_transitions_job(spark, root).agg(F.sum("transitions")).first()[0]
    views = pageflow.page_view_counts_job(spark, root)
    n_actions = views.agg(F.sum("views")).first()[0]
    n_sessions = valid_actions(read_user_visit_action(spark, root), ["session_id"]) \
        .select("session_id").distinct().count()
    assert transitions == n_actions - n_sessions


def test_click_totals_sum_to_valid_messages(spark, data_dir):
    clicks = ads.parse_clicks(read_ad_click_log(spark, f"{data_dir}/sf0.01"))
    n = clicks.count()
    assert ads.ad_click_totals(clicks).agg(F.sum("click_count")).first()[0] == n
    assert ads.click_counts_per_bucket(clicks).agg(F.sum("click_count")).first()[0] == n
    assert ads.top_ads_per_area(clicks).groupBy("day", "area").count() \
        .where(F.col("count") > 3).count() == 0


def test_analyses_of_the_ingested_table_equal_those_of_the_raw_log(spark, data_dir, scratch):
    raw = read_user_visit_action(spark, f"{data_dir}/odd")
    table = actions.ingest_actions(raw, "ingested_check", "ingested_rejects_check",
                                   f"{scratch}/a", f"{scratch}/r")
    assert actions.is_ingested(table) and not actions.is_ingested(raw)
    for fn in (lambda a: categories.top_sessions_in_top_categories(a),
               lambda a: categories.category_counts(actions.select_actions(
                   a, ["kind", "category_ids"], "2025-03-03", "2025-03-20")),
               lambda a: pageflow.page_transition_rates(a),
               lambda a: pageflow.page_flow_conversion(a, [1, 2, 3, 4], "2025-03-01", "2025-03-31"),
               lambda a: pageflow.page_view_counts(a)):
        assert_same_rows(fn(table).collect(), fn(raw).collect())
    pruned = categories.category_counts(actions.select_actions(
        table, ["kind", "category_ids"], "2025-03-03", "2025-03-20"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_approximate_visitors_within_five_percent(spark, data_dir):
    for dataset in ("sf0.01", "sf0.1", "odd"):
        root = f"{data_dir}/{dataset}"
        exact = audience.shop_unique_visitors_job(spark, root)
        approx = audience.shop_unique_visitors_approx_job(spark, root)
        joined = exact.join(approx, "shop", "full_outer")
        assert joined.where(F.col("visitor_count").isNull()
                            | F.col("approx_visitor_count").isNull()).count() == 0
        worst = joined.agg(F.max(F.abs(F.col("approx_visitor_count") - F.col("visitor_count"))
                                 / F.col("visitor_count"))).first()[0]
        assert worst <= 0.05, (dataset, worst)
