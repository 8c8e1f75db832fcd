"""Each read-only job against a SQL statement of what it returns."""

from __future__ import annotations

import pytest

from quotelake.plans import bars, reports, responses, tables
from tests.oracle import assert_matches

CASES = [
    (responses.response_gate, responses.ACCEPTANCE_SQL),
    (responses.payload_parse, responses.PAYLOAD_SUMMARY_SQL),
    (responses.bar_project, responses.PROJECTED_BARS_SQL),
    (responses.pair_tag, responses.TAGGED_BARS_SQL),
    (responses.latest_bar, responses.LAST_BAR_SQL),
    (responses.epoch_to_timestamp, responses.BAR_EPOCHS_SQL),
    (responses.snapshot_complete, responses.COMPLETE_SLOTS_SQL),
    (responses.late_fetches, responses.LATE_FETCHES_SQL),
    (responses.response_reject_summary, responses.REJECT_SUMMARY_SQL),
    (responses.retry_recovery, responses.RETRY_RECOVERY_SQL),
    (reports.coin_record_count, reports.RECORDS_PER_PAIR_SQL),
    (reports.pair_price_extremes, reports.PAIR_EXTREMES_SQL),
    (reports.daily_max_price, reports.DAILY_MAX_SQL),
    (reports.hourly_price_series, reports.HOURLY_SERIES_SQL),
    (reports.date_range_filter, reports.ALL_HOURLY_ROWS_SQL),
    (reports.hourly_coverage, reports.HOURLY_COVERAGE_SQL),
    (reports.hourly_history_dedup, reports.DISTINCT_HOURLY_ROWS_SQL),
    (reports.hourly_history_conflicts, reports.HOURLY_CONFLICTS_SQL),
    (reports.previous_hour_slot, reports.PREVIOUS_HOUR_SQL),
    (reports.run_plan, reports.RUN_PLAN_SQL),
    (reports.pair_fanout, reports.FANOUT_SQL),
    (reports.pair_list_check, reports.PAIR_ISSUES_SQL),
    (bars.hourly_rollup, bars.HOURLY_MEANS_SQL),
    (bars.hourly_rollup_scaled, bars.HOURLY_SCALED_MEANS_SQL),
    (tables.hourly_rollup_backfill, bars.HOURLY_MEANS_OF_VERSIONS_SQL),
    (bars.lake_latest_version, bars.LATEST_VERSIONS_SQL),
    (bars.group_first, bars.GROUP_FIRST_SQL),
    (bars.minute_counts_per_hour, bars.MINUTE_COUNTS_SQL),
    (bars.current_prices, bars.CURRENT_PRICES_SQL),
    (bars.lake_key_versions, bars.KEY_VERSIONS_SQL),
    (bars.bar_quality_check, bars.BAD_BARS_SQL),
    (bars.price_candles, bars.HOURLY_CANDLES_SQL),
    (bars.stale_pairs, bars.STALE_PAIRS_SQL),
    (reports.price_changes, reports.PRICE_CHANGES_SQL),
    (reports.return_correlation, reports.RETURN_CORRELATION_SQL),
    (bars.misfiled_bars, bars.MISFILED_SQL),
    (bars.lake_folder_stats, bars.FOLDER_STATS_SQL),
    (bars.missing_minutes, bars.MISSING_MINUTES_SQL),
    (bars.gap_runs, bars.GAP_RUNS_SQL),
    (bars.hour_floor, bars.HOUR_STARTS_SQL),
    (bars.partition_date, bars.BAR_DATES_SQL),
    (bars.slot_keys, bars.SLOT_FOLDERS_SQL),
    (bars.hourly_reconcile, bars.RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_root
    import os

    root = os.path.join(data_root(), scale)
    assert_matches(job(spark, root), sql, root)
