"""Jobs over the fetch log (``quote_responses``) that only read.

Each function takes a Spark session and the folder holding the project's
tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import checks, ingest
from quotelake.sources import tables


def response_gate(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Accepted or rejected, with a reason, for every logged response."""
    return ingest.response_gate(tables.quote_responses(spark, root), strict=strict)


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Whether each body parses as one JSON object, its status and its bar count."""
    return ingest.payload_summary(tables.quote_responses(spark, root))


def bar_project(spark: SparkSession, root: str) -> DataFrame:
    """Every bar of every accepted response, with its position in the array."""
    return ingest.bar_project(tables.quote_responses(spark, root))


def pair_tag(spark: SparkSession, root: str) -> DataFrame:
    """Projected bars tagged with the pair the request asked for."""
    return ingest.pair_tag(tables.quote_responses(spark, root))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The last bar by array position of each accepted response."""
    return ingest.latest_bar(tables.quote_responses(spark, root))


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Unix-seconds bar times of every parsed body, with their UTC timestamps."""
    return ingest.bar_epochs(tables.quote_responses(spark, root))


def snapshot_complete(spark: SparkSession, root: str) -> DataFrame:
    """Fetch minutes at which every pair listed then got an accepted response."""
    return ingest.snapshot_complete(tables.quote_responses(spark, root), tables.pairs(spark, root))


def late_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Fetches answered in a later minute than the one they were scheduled for."""
    return checks.late_fetches(tables.quote_responses(spark, root))


def response_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses per day, pair and reason."""
    return checks.response_reject_summary(tables.quote_responses(spark, root))


def retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """For fetches whose first attempt failed, whether a retry was accepted."""
    return checks.retry_recovery(tables.quote_responses(spark, root))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their own names. Tests compare each job
# with its statement.

#: Each response's parse flag, status, bar count and rejection reason.
GATED_RESPONSES_SQL = """
WITH v AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb FROM quote_responses
), p AS (
  SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS parsed FROM v
), s AS (
  SELECT *,
    CASE WHEN parsed AND json_type(jb, '$.Response') = 'VARCHAR' THEN jb ->> '$.Response' END AS status,
    CASE WHEN parsed AND json_type(jb, '$.Data.Data') = 'ARRAY'
         THEN CAST(json_array_length(jb, '$.Data.Data') AS INTEGER) END AS n_bars
  FROM p
)
SELECT *,
  CASE WHEN body IS NULL THEN 'fetch_failed'
       WHEN NOT parsed THEN 'malformed'
       WHEN status IS DISTINCT FROM 'Success' THEN 'bad_status'
       WHEN coalesce(n_bars, 0) = 0 THEN 'no_bars' END AS reason
FROM s
"""

#: Acceptance and reason per response.
ACCEPTANCE_SQL = f"""
SELECT response_id, reason IS NULL AS accepted, reason FROM ({GATED_RESPONSES_SQL})
"""

#: Parse flag, status text and bar count per response.
PAYLOAD_SUMMARY_SQL = f"""
SELECT response_id, parsed, status, n_bars FROM ({GATED_RESPONSES_SQL})
"""

#: Every element of the bar array of every parsed body, 1-based.
BAR_ELEMENTS_SQL = f"""
WITH g AS ({GATED_RESPONSES_SQL}),
e AS (
  SELECT g.*, i, '$.Data.Data[' || i || ']' AS path
  FROM g, range(CAST(coalesce(n_bars, 0) AS BIGINT)) t(i)
)
SELECT response_id, coin, currency, slot, fetched_at, reason, n_bars,
  CAST(i + 1 AS INTEGER) AS position,
  TRY_CAST(json_extract_string(jb, path || '.time') AS BIGINT) AS epoch,
  to_timestamp(TRY_CAST(json_extract_string(jb, path || '.time') AS BIGINT)) AS time,
  TRY_CAST(json_extract_string(jb, path || '.high') AS DOUBLE) AS high,
  TRY_CAST(json_extract_string(jb, path || '.low') AS DOUBLE) AS low,
  TRY_CAST(json_extract_string(jb, path || '.open') AS DOUBLE) AS open
FROM e
"""

#: Bars of accepted responses with their position.
PROJECTED_BARS_SQL = f"""
SELECT response_id, position, time, high, low, open FROM ({BAR_ELEMENTS_SQL}) WHERE reason IS NULL
"""

#: Projected bars tagged with the requested pair.
TAGGED_BARS_SQL = f"""
SELECT time, high, low, open, coin, currency, response_id, position
FROM ({BAR_ELEMENTS_SQL}) WHERE reason IS NULL
"""

#: The last element of each accepted response's bar array.
LAST_BAR_SQL = f"""
SELECT response_id, time, high, low, open FROM ({BAR_ELEMENTS_SQL})
WHERE reason IS NULL AND position = n_bars
"""

#: Unix-seconds times of every bar element of every parsed body.
BAR_EPOCHS_SQL = f"""
SELECT response_id, position, epoch, time FROM ({BAR_ELEMENTS_SQL})
"""

#: Slots where every pair listed then has an accepted response.
COMPLETE_SLOTS_SQL = f"""
WITH g AS ({GATED_RESPONSES_SQL}),
slots AS (SELECT DISTINCT slot FROM quote_responses),
listed AS (
  SELECT s.slot, p.coin, p.currency FROM slots s JOIN pairs p
  ON p.added_at <= s.slot AND (p.removed_at IS NULL OR p.removed_at > s.slot)
),
ok AS (SELECT DISTINCT slot, coin, currency FROM g WHERE reason IS NULL)
SELECT l.slot, count(*) AS n_pairs FROM listed l
LEFT JOIN ok USING (slot, coin, currency)
GROUP BY l.slot HAVING count(*) = count(ok.slot)
"""

#: Fetches answered in a later minute than their slot.
LATE_FETCHES_SQL = """
SELECT response_id, slot, coin, currency, fetched_at,
  CAST((epoch_us(fetched_at) - epoch_us(slot)) // 1000000 AS BIGINT) AS delay_seconds
FROM quote_responses
WHERE date_trunc('minute', fetched_at) > date_trunc('minute', slot)
"""

#: Rejected responses per UTC day of slot, pair and reason.
REJECT_SUMMARY_SQL = f"""
SELECT CAST(slot AS DATE) AS day, coin, currency, reason, count(*) AS rejected
FROM ({GATED_RESPONSES_SQL}) WHERE reason IS NOT NULL
GROUP BY ALL
"""

#: Fetches whose first attempt failed, and whether a retry was accepted.
RETRY_RECOVERY_SQL = f"""
SELECT slot, coin, currency, count(*) AS attempts,
  coalesce(bool_or(attempt > 1 AND reason IS NULL), false) AS recovered
FROM ({GATED_RESPONSES_SQL})
GROUP BY slot, coin, currency
HAVING coalesce(bool_or(attempt = 1), false) AND NOT coalesce(bool_or(attempt = 1 AND reason IS NULL), false)
"""
