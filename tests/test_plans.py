"""Physical plans: filters and pruning reach the scan, aggregates hash, top-n limits
before the shuffle, and nothing runs Python per row or pairs all rows."""

from __future__ import annotations

import re

import pytest

from shopflow.plans import actions, ads, audience, categories, pageflow, visits
from shopflow.session import stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_date_range_is_pushed_to_the_scan(spark, data_dir):
    df = pageflow.page_flow_conversion_report_job(spark, f"{data_dir}/sf0.01")
    plan = _formatted(df)
    assert "PushedFilters: [IsNotNull(action_time), GreaterThanOrEqual(action_time,2025-03-01), " \
           "LessThan(action_time,2025-04-01)]" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _formatted(categories.category_counts_job(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<action_time:string,click_category_id:bigint," \
           "order_category_ids:string,pay_category_ids:string,seq:bigint>" in plan


@pytest.mark.parametrize("job", [
    categories.category_counts_job, actions.classify_actions_job, ads.ad_click_totals_job,
    ads.admitted_clicks_job, pageflow.page_view_counts_job])
def test_deduplication_hashes(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize("job", [
    categories.top_sessions_in_top_categories_job, ads.top_ads_per_area_job,
    ads.top_ads_per_city_ad_job, audience.shop_top_visitors_job])
def test_top_n_limits_before_the_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [
    categories.top_sessions_in_top_categories_job, pageflow.page_transition_rates_job,
    ads.admitted_clicks_job, ads.click_trend_job, ads.click_trend_by_arrival_job,
    audience.active_user_age_summary_job, audience.shop_unique_visitors_job])
def test_no_python_and_no_pairing(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_sessions_combine_before_their_shuffle(spark, data_dir):
    plan = _plan(visits.session_summaries_job(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange") == 2 and re.search(r"hashpartitioning\(session_id#\d+, date_trunc\(hour", plan)


def test_clicks_are_shuffled_for_the_blacklist_only_if_it_is_long(spark, data_dir):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    results = []
    try:
        for limit, join, shuffles in (("10k", "BroadcastHashJoin", 1), ("1", "SortMergeJoin", 2)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)  # the log has more than 10k, the list less
            admitted = ads.admitted_clicks_job(spark, f"{data_dir}/sf0.01")
            plan = _plan(admitted)
            assert join in plan and len(re.findall(r"Exchange hashpartitioning", plan)) == shuffles + 1  # one for the list
            results.append(sorted(admitted.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert results[0] == results[1]


def test_only_messages_of_suspects_are_shuffled_for_the_blacklist(spark, data_dir, monkeypatch):
    lists = {}

    def noted(df, name):
        lists[name] = df
        return stored(df, name)

    monkeypatch.setattr(ads, "stored", noted)
    ads.admitted_clicks_job(spark, f"{data_dir}/sf0.01")
    plan = _plan(lists["blacklist"])  # printed from the result down to the scan
    assert plan.index("Exchange hashpartitioning(kafka_partition") < plan.index("LeftSemi")


def test_the_daily_report_shuffles_actions_once(spark, data_dir):
    plan = _plan(visits.daily_site_report_job(spark, f"{data_dir}/sf0.01"))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["day", "day", "user_id"]
