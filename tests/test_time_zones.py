"""Results do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from quotelake.plans import bars, reports, responses
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (bars.hourly_rollup, bars.HOURLY_MEANS_SQL),
    (bars.partition_date, bars.BAR_DATES_SQL),
    (bars.slot_keys, bars.SLOT_FOLDERS_SQL),
    (bars.misfiled_bars, bars.MISFILED_SQL),
    (reports.daily_max_price, reports.DAILY_MAX_SQL),
    (reports.run_plan, reports.RUN_PLAN_SQL),
    (responses.response_reject_summary, responses.REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_a_half_hour_zone(spark, job, sql):
    root = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        result = job(spark, root)
        result.cache().count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_matches(result, sql, root)
    result.unpersist()
