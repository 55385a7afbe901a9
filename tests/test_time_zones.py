"""Results do not depend on the session time zone: days are UTC days and timestamps
are the same instants whatever zone the session renders them in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.plans import actions, ads, categories, pageflow
from tests.conftest import normalized

JOBS = [ads.ad_click_totals_job, ads.ad_clicks_per_second_job, ads.click_trend_job,
        ads.top_ads_json_job, categories.category_top10_as_written_job,
        pageflow.page_flow_conversion_report_job, actions.category_action_events_job]


def _instants(df):
    return df.select(*[F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


@pytest.mark.parametrize("job", JOBS)
def test_job_ignores_session_zone(spark, data_dir, job):
    root = f"{data_dir}/odd"
    utc = normalized(_instants(job(spark, root)).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = normalized(_instants(job(spark, root)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
