"""The command line runs any job by name and writes or prints its result."""

from __future__ import annotations

import pytest

from shopflow.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("category_counts", "top_categories", "page_flow_conversion_report",
                 "ad_blacklist_stream", "ingest_user_actions", "load_dimension_tables"):
        assert name in jobs


def test_writes_a_new_output_and_refuses_to_replace_it(spark, data_dir, scratch, capsys):
    out = f"{scratch}/counts"
    assert main(["category_counts", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["category_counts", f"{data_dir}/sf0.001", "--output", out])


def test_prints_rows(data_dir, capsys):
    assert main(["top_categories", f"{data_dir}/sf0.001", "--show", "3"]) == 0
    assert "category_id" in capsys.readouterr().out
