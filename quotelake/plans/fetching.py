"""Fetch jobs: ask the quote service for each requested minute and land the bars.

They replay the recorded answers of the service. For live use call
:func:`quotelake.sources.fetch.quote_fetch` with its HTTP transport, or run the
lasting job of :mod:`quotelake.streaming.live`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import runs
from quotelake.plans import ingest, reports
from quotelake.plans import responses as responses_sql
from quotelake.sources import fetch, lake, replay, tables
from quotelake.sources.workspace import parquet_write_settings, run_database, session_conf


def _fetched(spark: SparkSession, root: str, table: str) -> DataFrame:
    # Written before use, or every action would ask the service again.
    requests = runs.pair_fanout(tables.run_requests(spark, root), tables.tracked_pairs(spark, root))
    recorded = replay.with_recorded_answers(requests, tables.service_answers(spark, root))
    with session_conf(spark, parquet_write_settings()):
        fetch.quote_fetch(recorded, replay.recorded_transport).write.saveAsTable(table)
    return spark.table(table)


def quote_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Every answer or failure for the latest quote of each listed pair at each requested minute."""
    return _fetched(spark, root, f"{run_database(spark, 'quote_fetch')}.responses")


def minute_fetch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Fetch each requested minute's quotes and land the bars in the lake."""
    db = run_database(spark, "minute_fetch_ingest")
    ingest.land_responses(spark, _fetched(spark, root, f"{db}.responses"), f"{db}.lake", f"{db}.quarantine")
    return lake.read_lake(spark, f"{db}.lake")


# Reference SQL (DuckDB dialect) of what the jobs return, over the tables as views.
# The recorded answers take the place of the fetch log that other statements read.

#: Recorded answers to all requests, in the shape of the fetch log; second ones may not have been asked for.
RECORDED_LOG_SQL = f"""
WITH pairs AS (SELECT listing_id AS pair_id, coin, currency, added_at, removed_at FROM tracked_pairs)
SELECT DISTINCT ON (f.slot, f.url, a.attempt) a.answer_id AS response_id, f.slot, f.coin, f.currency, f.url,
  a.answered_at AS fetched_at, a.status_code, a.body, a.error, a.attempt
FROM ({reports.FANOUT_SQL}) f JOIN service_answers a ON a.slot = f.slot AND a.url = f.url
ORDER BY f.slot, f.url, a.attempt, a.answer_id
"""

#: Answers asked for: all first ones, and second ones where the first held no bars.
FETCHED_SQL = f"""
WITH quote_responses AS ({RECORDED_LOG_SQL}), g AS ({responses_sql.GATED_RESPONSES_SQL})
SELECT response_id, slot, coin, currency, url, fetched_at, status_code, body, error, attempt FROM g
WHERE attempt = 1 OR (slot, url) NOT IN (SELECT (slot, url) FROM g WHERE attempt = 1 AND reason IS NULL)
"""

#: The last bar of each accepted answer.
FETCHED_BARS_SQL = f"""
WITH quote_responses AS ({FETCHED_SQL}) {ingest.LANDED_LAST_BARS_SQL}
"""
