"""Result and dimension tables: appends accumulate per run, overwrites replace, and a
bad dimension key fails without touching the table."""

from __future__ import annotations

import pytest

from shopflow.plans import categories, dimensions
from shopflow.sources import append_to_table, overwrite_table, read_results_of_run, read_user_visit_action
from shopflow.schemas import CITY_INFO, DIMENSIONS as SCHEMAS


def test_report_appends_one_run_per_task_id(spark, data_dir, scratch):
    raw = read_user_visit_action(spark, f"{data_dir}/sf0.001")
    table = "report_append_check"
    first = categories.category_top10_report(raw, "2025-03-01", "2025-03-31", table, f"{scratch}/t")
    second = categories.category_top10_report(raw, "2025-03-01", "2025-03-31", table)
    assert first != second
    assert spark.table(table).count() == 20
    rows = read_results_of_run(spark, table, first).collect()
    assert len(rows) == 10 and {r.task_id for r in rows} == {first}
    sessions = categories.category_top10_session_report(
        raw, first, "2025-03-01", "2025-03-31", table, "report_sessions_check", f"{scratch}/s")
    got = sessions.collect()
    assert got and {r.task_id for r in got} == {first}
    assert {r.category_id for r in got} <= {r.category_id for r in rows}


def test_overwrite_replaces(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    overwrite_table(df, "overwrite_check", location=f"{scratch}/o")
    overwrite_table(df, "overwrite_check", location=f"{scratch}/o")
    assert spark.table("overwrite_check").count() == 1
    append_to_table(df, "overwrite_check")
    assert spark.table("overwrite_check").count() == 2


@pytest.mark.parametrize("bad_rows", [[(1, "x", "a"), (1, "y", "b")], [(None, "x", "a")]])
def test_dimension_with_bad_key_fails_and_leaves_tables(spark, data_dir, scratch, bad_rows):
    database = f"dims_{abs(hash(str(bad_rows)))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{scratch}/db'")
    dimensions.load_dimension_tables(spark, f"{data_dir}/sf0.001", database, f"{scratch}/dims")
    before = {t: spark.table(f"{database}.{t}").count() for t in SCHEMAS}
    bad_root = f"{scratch}/bad"
    for name, schema in SCHEMAS.items():
        rows = spark.read.schema(schema).parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "city_info":
            rows = spark.createDataFrame(bad_rows, CITY_INFO)
        rows.write.parquet(f"{bad_root}/{name}.parquet")
    with pytest.raises(dimensions.DimensionKeyError):
        dimensions.load_dimension_tables(spark, bad_root, database, f"{scratch}/dims")
    assert {t: spark.table(f"{database}.{t}").count() for t in SCHEMAS} == before


def test_load_dimension_tables(spark, data_dir, scratch):
    got = {r.table_name: (r.row_count, r.distinct_keys)
           for r in dimensions.load_dimension_tables(spark, f"{data_dir}/sf0.001",
                                                     location_root=f"{scratch}/dims").collect()}
    assert got["city_info"] == (40, 40) and got["product_info"] == (5000, 5000)
    assert got["user_info"][0] == got["user_info"][1]
