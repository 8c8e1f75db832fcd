"""Physical plans: pushed filters, single exchanges, no Python outside the fetch."""

from __future__ import annotations

import datetime as dt
import os

from quotelake.plans import bars, lakejobs, reports, responses
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_has_one_exchange_and_prunes_columns(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(bars.hourly_rollup(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    assert "source_file" not in plan and "fetched_at" not in plan


def test_hour_scan_pushes_folder_filters(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(lakejobs.lake_hour_scan(spark, root, dt.date(2026, 11, 30), 14))
    assert "PushedFilters: [IsNotNull(dt), IsNotNull(hr), EqualTo(dt,2026-11-30), EqualTo(hr,14)]" in plan


def test_date_filter_reaches_the_scan(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(reports.date_range_filter(spark, root, "2026-11-01", "2026-11-02"))
    assert "GreaterThanOrEqual(time,2026-11-01" in plan and "LessThan(time,2026-11-03" in plan


def test_only_the_fetch_runs_python(spark):
    root = os.path.join(data_root(), "sf0.01")
    for job in (bars.hourly_rollup, bars.lake_latest_version, responses.response_gate, responses.bar_project):
        plan = _plan(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_body_parsed_once_per_row(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(responses.latest_bar(spark, root))
    assert plan.count("parseJson(") == 1
