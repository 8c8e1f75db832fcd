"""Dashboard and health reports over the stored hourly table, and run planning."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import prices, reports, runs
from quotelake.operators.pairs import pair_list_check as _pair_list_check
from quotelake.sources import tables

DateLike = _dt.date | str | None


def date_range_filter(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Hourly rows within an optional inclusive range of UTC dates."""
    return reports.date_range_filter(tables.hourly_history(spark, root), start, end)


def coin_record_count(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Tile 1: hourly records per pair."""
    return reports.coin_record_count(tables.hourly_history(spark, root), start, end)


def pair_price_extremes(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Tile 2: historical maximum and minimum of the hourly averages per pair."""
    return reports.pair_price_extremes(tables.hourly_history(spark, root), start, end)


def daily_max_price(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Tile 3: daily maximum of the hourly averages per pair."""
    return reports.daily_max_price(tables.hourly_history(spark, root), start, end)


def price_changes(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Each pair's price change over the last ``hours`` hours at every stored hour."""
    return prices.price_changes(tables.hourly_history(spark, root), hours)


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Which coins move together: correlation of hourly price changes per currency."""
    return prices.return_correlation(tables.hourly_history(spark, root))


def hourly_price_series(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Tile 4: hourly price of each pair over time, ordered by pair and time."""
    return reports.hourly_price_series(tables.hourly_history(spark, root), start, end)


def dashboard_refresh(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """All four tiles under one date filter, as one long table the dashboard reads."""
    return reports.dashboard_long(tables.hourly_history(spark, root), start, end)


def hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours present per pair and day in the stored hourly table."""
    return reports.hourly_coverage(tables.hourly_history(spark, root))


def hourly_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly table without rows that retried appends wrote twice."""
    return reports.hourly_dedup(tables.hourly_history(spark, root))


def hourly_history_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly keys stored with disagreeing values."""
    return reports.hourly_conflicts(tables.hourly_history(spark, root))


def run_plan(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs to execute from the requested runs, with their targets."""
    return runs.run_plan(tables.run_requests(spark, root))


def previous_hour_slot(spark: SparkSession, root: str) -> DataFrame:
    """The hour each requested run processes."""
    return runs.previous_hour_slot(tables.run_requests(spark, root))


def pair_fanout(spark: SparkSession, root: str, base_url: str = runs.DEFAULT_BASE_URL) -> DataFrame:
    """One quote request per listed pair and requested ingest minute."""
    return runs.pair_fanout(tables.run_requests(spark, root), tables.pairs(spark, root), base_url)


def pair_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Untidy symbols and markets listed twice in the configured pair list."""
    return _pair_list_check(tables.pairs(spark, root))



# Reference SQL (DuckDB dialect) stating what the jobs above return with no
# date filter, over the tables registered as views under their own names.

#: Hourly rows per pair.
RECORDS_PER_PAIR_SQL = """
SELECT coin, currency, count(*) AS records FROM hourly_history GROUP BY coin, currency
"""

#: Greatest average high and least average low per pair.
PAIR_EXTREMES_SQL = """
SELECT coin, currency, max(avg_high_price) AS max_price, min(avg_low_price) AS min_price
FROM hourly_history GROUP BY coin, currency
"""

#: Greatest average high per pair and UTC day.
DAILY_MAX_SQL = """
SELECT CAST(time AS DATE) AS day, coin, currency, max(avg_high_price) AS max_price
FROM hourly_history GROUP BY ALL
"""

#: Mean stored open per pair and hour.
HOURLY_SERIES_SQL = """
SELECT time, coin, currency, avg(avg_open_price) AS price
FROM hourly_history GROUP BY ALL ORDER BY coin, currency, time
"""

#: The hourly table unfiltered.
ALL_HOURLY_ROWS_SQL = """
SELECT time, coin, avg_high_price, avg_low_price, avg_open_price, currency FROM hourly_history
"""

#: Distinct hours and all rows per pair and UTC day.
HOURLY_COVERAGE_SQL = """
SELECT CAST(time AS DATE) AS day, coin, currency, count(DISTINCT time) AS n_hours, count(*) AS n_rows
FROM hourly_history GROUP BY ALL
"""

#: Distinct whole hourly rows.
DISTINCT_HOURLY_ROWS_SQL = """
SELECT DISTINCT time, coin, avg_high_price, avg_low_price, avg_open_price, currency FROM hourly_history
"""

#: Hourly keys with two or more distinct price triples.
HOURLY_CONFLICTS_SQL = """
SELECT time, coin, currency, count(*) AS n_rows,
  count(DISTINCT (avg_high_price, avg_low_price, avg_open_price)) AS n_versions,
  max(avg_high_price) - min(avg_high_price) AS max_high_spread
FROM hourly_history GROUP BY time, coin, currency
HAVING count(DISTINCT (avg_high_price, avg_low_price, avg_open_price)) >= 2
"""

#: Run-time text parsed under the exact format rule, per request.
PARSED_RUN_TIMES_SQL = r"""
SELECT *,
  CASE WHEN regexp_full_match(coalesce(run_time, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
       THEN CAST(try_strptime(run_time || ' +0000', '%Y-%m-%d %H:%M %z') AS TIMESTAMPTZ) END AS run_at
FROM run_requests
"""

#: Target hour of each request.
PREVIOUS_HOUR_SQL = f"""
SELECT request_id, run_time, date_trunc('hour', run_at) - INTERVAL 1 HOUR AS target_hour
FROM ({PARSED_RUN_TIMES_SQL})
"""

#: Distinct runs with their targets.
RUN_PLAN_SQL = f"""
SELECT job, run_at,
  CASE WHEN job IN ('minute_load', 'rollup') THEN date_trunc('hour', run_at) - INTERVAL 1 HOUR
       WHEN job = 'ingest' THEN run_at END AS target,
  count(*) AS n_requests, min(requested_at) AS first_requested_at
FROM ({PARSED_RUN_TIMES_SQL}) WHERE run_at IS NOT NULL
GROUP BY job, run_at
"""

#: One request per listed pair and ingest slot.
FANOUT_SQL = f"""
WITH s AS (
  SELECT DISTINCT run_at AS slot, coalesce(currency, 'EUR') AS req_currency
  FROM ({PARSED_RUN_TIMES_SQL}) WHERE job = 'ingest' AND run_at IS NOT NULL
)
SELECT DISTINCT s.slot, p.coin, p.currency,
  'https://quotes.example.net/data/v2/histominute?fsym=' || p.coin || '&tsym=' || p.currency || '&limit=1' AS url
FROM s JOIN pairs p ON p.currency = s.req_currency
  AND p.added_at <= s.slot AND (p.removed_at IS NULL OR p.removed_at > s.slot)
"""

#: Listing issues: untidy text and overlapping listings of one market.
PAIR_ISSUES_SQL = r"""
WITH t AS (
  SELECT *, upper(regexp_replace(coin, '^\s+|\s+$', '', 'g')) AS tc,
            upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS tq,
            coalesce(removed_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e
  FROM pairs
)
SELECT pair_id, coin, currency, 'untidy_text' AS issue FROM t WHERE coin <> tc OR currency <> tq
UNION ALL
SELECT DISTINCT a.pair_id, a.coin, a.currency, 'duplicate_listing' FROM t a JOIN t b
  ON a.tc = b.tc AND a.tq = b.tq AND a.pair_id <> b.pair_id
 AND a.added_at < b.e AND b.added_at < a.e AND a.added_at < a.e AND b.added_at < b.e
"""

#: Correlation of hourly changes over the hours that two coins share.
RETURN_CORRELATION_SQL = """
WITH p AS (SELECT time, coin, currency, avg(avg_open_price) AS price FROM hourly_history GROUP BY ALL),
c AS (SELECT p.time, p.coin, p.currency, p.price / e.price - 1 AS change
  FROM p JOIN p e ON e.coin = p.coin AND e.currency = p.currency AND e.time = p.time - INTERVAL 1 HOUR
  WHERE p.price > 0 AND isfinite(p.price) AND e.price > 0 AND isfinite(e.price))
SELECT a.currency, a.coin AS coin_a, b.coin AS coin_b, count(*) AS hours,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM c a JOIN c b ON a.time = b.time AND a.currency = b.currency AND a.coin < b.coin
GROUP BY ALL HAVING count(*) >= 2
"""

#: Price of every stored hour, that of a day earlier and the change.
PRICE_CHANGES_SQL = """
WITH p AS (SELECT time, coin, currency, avg(avg_open_price) AS price FROM hourly_history GROUP BY ALL)
SELECT p.time, p.coin, p.currency, p.price, e.price AS earlier_price,
  CASE WHEN e.price <> 0 THEN 100 * (p.price - e.price) / e.price END AS change_pct
FROM p LEFT JOIN p e ON e.coin = p.coin AND e.currency = p.currency AND e.time = p.time - INTERVAL 24 HOUR
"""
