"""Jobs over the landed lake (``lake_bars``) that only read.

Each function takes a Spark session and the folder holding the project's
tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import timekeys
from quotelake.operators import checks, gaps, prices, reports, rollup, versions
from quotelake.operators.pairs import market_symbol
from quotelake.plans import params
from quotelake.schemas import MINUTE_BAR
from quotelake.sources import tables, warehouse
from quotelake.sources.lake import insert_rows
from quotelake.sources.workspace import run_database

BAR_COLUMNS = [f.name for f in MINUTE_BAR.fields]


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of every lake row as given (the flagship operator)."""
    return rollup.hourly_rollup(tables.lake_bars(spark, root).select(*BAR_COLUMNS))


def hourly_rollup_scaled(spark: SparkSession, root: str, scale: int = 2) -> DataFrame:
    """Hourly means with prices fixed to ``scale`` decimals and summed exactly."""
    return rollup.hourly_rollup(tables.lake_bars(spark, root).select(*BAR_COLUMNS), price_scale=scale)


def hourly_rollup_folder(
    spark: SparkSession, root: str, day: _dt.date | None = None, hour: int | None = None
) -> DataFrame:
    """Hourly means of every row filed in one folder, grouped by each row's own bar hour."""
    lake = tables.lake_bars(spark, root)
    if day is None or hour is None:
        day, hour = params.busiest_folder(lake)
    folder = lake.where((F.col("dt") == F.lit(day)) & (F.col("hr") == F.lit(hour)))
    return rollup.hourly_rollup(folder.select(*BAR_COLUMNS))


def hourly_rollup_literal(
    spark: SparkSession, root: str, day: _dt.date | None = None, hour: int | None = None
) -> DataFrame:
    """One folder grouped by coin only, the rollup exactly as first written."""
    lake = tables.lake_bars(spark, root)
    if day is None or hour is None:
        day, hour = params.busiest_folder(lake)
    folder = lake.where((F.col("dt") == F.lit(day)) & (F.col("hr") == F.lit(hour)))
    return rollup.coin_only_rollup(folder.select(*BAR_COLUMNS))


def group_first(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic first time and currency per coin."""
    return rollup.group_first(tables.lake_bars(spark, root).select("coin", "time", "currency"))


def minute_counts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Bars behind each hourly mean, and minutes missing from the hour."""
    return rollup.minute_counts(tables.lake_bars(spark, root))


def lake_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """One current version per bar key: last write wins."""
    chosen = versions.latest_version(tables.lake_bars(spark, root))
    return chosen.select(*BAR_COLUMNS, "slot", "fetched_at")


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's latest bar in the lake, in its current version."""
    lake = tables.lake_bars(spark, root)
    latest = lake.groupBy("coin", "currency").agg(F.max("time").alias("time"))
    # Only the last minute of each pair is kept before choosing versions.
    last_rows = lake.join(latest, on=["coin", "currency", "time"], how="left_semi")
    return versions.latest_version(last_rows).select(*BAR_COLUMNS)


def lake_key_versions(spark: SparkSession, root: str) -> DataFrame:
    """Bar keys stored more than once, and whether their copies disagree."""
    return versions.key_versions(tables.lake_bars(spark, root))


def bar_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars whose prices cannot be right, written to a quarantine table with the reason."""
    flagged = checks.bar_quality_check(tables.lake_bars(spark, root))
    return _quarantined(spark, flagged, f"{run_database(spark, 'bar_quality_check')}.bar_quarantine")


def _quarantined(spark: SparkSession, flagged: DataFrame, table: str) -> DataFrame:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (time TIMESTAMP, coin STRING, currency STRING, "
        "fetched_at TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, reason STRING, day DATE) "
        "USING parquet PARTITIONED BY (day)"
    )
    insert_rows(
        spark, flagged.withColumn("day", timekeys.utc_date("time")), table,
        [*flagged.columns, "day"], ["day"], ["coin", "currency", "time"],
    )
    return spark.table(table).select(*flagged.columns)


def clean_minute_table(spark: SparkSession, root: str) -> DataFrame:
    """One bar per market and minute, whatever the market's spelling, without impossible bars.

    Those are set aside in a quarantine table before versions are chosen, so a
    faulty late version never hides a sound earlier one.
    """
    db = run_database(spark, "clean_minute_table")
    judged = tables.lake_bars(spark, root).withColumn("reason", checks.bar_fault())
    set_aside = judged.where("reason IS NOT NULL").select(
        "time", "coin", "currency", "fetched_at", "high", "low", "open", "reason"
    )
    _quarantined(spark, set_aside, f"{db}.bar_quarantine")
    tidy = judged.where("reason IS NULL").withColumns({c: market_symbol(F.col(c)) for c in ("coin", "currency")})
    warehouse.create_minute_table_from(spark, versions.latest_version(tidy, carry=()), f"{db}.minute")
    return warehouse.read_minute(spark, f"{db}.minute")


def price_candles(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Opening, highest and lowest price per pair and candle."""
    return prices.price_candles(tables.lake_bars(spark, root), minutes)


def stale_pairs(
    spark: SparkSession, root: str, instants: list[_dt.datetime] | None = None, minutes: int = 1
) -> DataFrame:
    """Listed pairs without a recent bar, at the given instants or every full hour of the lake."""
    return prices.stale_pairs(tables.pairs(spark, root), tables.lake_bars(spark, root), instants, minutes)


def misfiled_bars(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows filed under another folder than their bar time."""
    return checks.misfiled_bars(tables.lake_bars(spark, root))


def lake_folder_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and bar hours per filing folder of the lake."""
    return checks.lake_folder_stats(tables.lake_bars(spark, root))


def missing_minutes(
    spark: SparkSession, root: str, start: _dt.datetime | None = None, end: _dt.datetime | None = None
) -> DataFrame:
    """Minutes at which a listed pair has no bar in the lake."""
    return gaps.missing_minutes(tables.lake_bars(spark, root), tables.pairs(spark, root), start, end)


def gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Missing minutes grouped into maximal runs per pair."""
    return gaps.gap_runs(gaps.missing_minutes(tables.lake_bars(spark, root), tables.pairs(spark, root)))


def hour_floor(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct bar time with the start of its UTC hour."""
    times = tables.lake_bars(spark, root).select("time").distinct()
    return times.select("time", timekeys.hour_floor("time").alias("hour_start"))


def partition_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct bar time with its UTC calendar date."""
    times = tables.lake_bars(spark, root).select("time").distinct()
    return times.select("time", timekeys.utc_date("time").alias("day"))


def slot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct run slot with its date folder, hour folder and minute stamp."""
    slots = tables.lake_bars(spark, root).select("slot").distinct()
    keys = timekeys.slot_keys("slot")
    return slots.select("slot", *[c.alias(n) for n, c in keys.items()])


def hourly_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly rows beside a fresh rollup of the lake, for keys both hold."""
    fresh = rollup.hourly_rollup(versions.latest_version(tables.lake_bars(spark, root)))
    return reports.hourly_reconcile(tables.hourly_history(spark, root), fresh)


# Reference SQL (DuckDB dialect) stating what the jobs above return with their
# default parameters, over the tables registered as views under their own names.

#: Mean high, low and open per UTC hour and pair over every lake row.
HOURLY_MEANS_SQL = """
SELECT date_trunc('hour', time) AS time, coin, avg(high) AS avg_high_price,
  avg(low) AS avg_low_price, avg(open) AS avg_open_price, currency
FROM lake_bars GROUP BY date_trunc('hour', time), coin, currency
"""

#: Hourly means of prices rounded to two decimals (from their shortest decimal text) and summed exactly.
HOURLY_SCALED_MEANS_SQL = """
SELECT date_trunc('hour', time) AS time, coin,
  CAST(sum(CAST(CAST(high AS VARCHAR) AS DECIMAL(28, 2))) AS DOUBLE) / count(high) AS avg_high_price,
  CAST(sum(CAST(CAST(low AS VARCHAR) AS DECIMAL(28, 2))) AS DOUBLE) / count(low) AS avg_low_price,
  CAST(sum(CAST(CAST(open AS VARCHAR) AS DECIMAL(28, 2))) AS DOUBLE) / count(open) AS avg_open_price,
  currency
FROM lake_bars GROUP BY date_trunc('hour', time), coin, currency
"""

#: The last-written version of each bar key.
LATEST_VERSIONS_SQL = """
SELECT time, high, low, open, coin, currency, slot, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY coin, currency, time
    ORDER BY fetched_at DESC, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST,
             slot DESC NULLS LAST) AS rn
  FROM lake_bars) WHERE rn = 1
"""

#: Hourly means over the latest versions.
HOURLY_MEANS_OF_VERSIONS_SQL = f"""
SELECT date_trunc('hour', time) AS time, coin, avg(high) AS avg_high_price,
  avg(low) AS avg_low_price, avg(open) AS avg_open_price, currency
FROM ({LATEST_VERSIONS_SQL}) GROUP BY date_trunc('hour', time), coin, currency
"""

#: Least time per coin and least currency at that time.
GROUP_FIRST_SQL = """
SELECT coin, min(time) AS first_time,
  min(currency) FILTER (WHERE time = mt) AS currency
FROM (SELECT *, min(time) OVER (PARTITION BY coin) AS mt FROM lake_bars) GROUP BY coin
"""

#: Bars and rows per UTC hour and pair.
MINUTE_COUNTS_SQL = """
SELECT date_trunc('hour', time) AS hour, coin, currency, count(DISTINCT time) AS n_bars,
  count(*) AS n_rows, 60 - count(DISTINCT time) AS n_missing
FROM lake_bars GROUP BY ALL
"""

#: Latest bar per pair in its current version.
CURRENT_PRICES_SQL = f"""
SELECT time, high, low, open, coin, currency FROM ({LATEST_VERSIONS_SQL}) v
WHERE time = (SELECT max(time) FROM lake_bars l WHERE l.coin = v.coin AND l.currency = v.currency)
"""

#: Keys stored more than once.
KEY_VERSIONS_SQL = """
SELECT coin, currency, time, count(*) AS n_rows, count(DISTINCT (high, low, open)) AS n_versions,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM lake_bars GROUP BY coin, currency, time HAVING count(*) >= 2
"""

#: Bars failing a price check, with the first reason.
BAD_BARS_SQL = """
SELECT time, coin, currency, fetched_at, high, low, open,
  CASE WHEN high IS NULL OR low IS NULL OR open IS NULL THEN 'null_price'
       WHEN high <= 0 OR low <= 0 OR open <= 0 THEN 'nonpositive_price'
       WHEN high < low THEN 'high_below_low' END AS reason
FROM lake_bars
WHERE high IS NULL OR low IS NULL OR open IS NULL OR high <= 0 OR low <= 0 OR open <= 0 OR high < low
"""

#: The last-written sound bar per tidy market and minute.
CLEAN_MINUTES_SQL = r"""
WITH t AS (
  SELECT * REPLACE (upper(regexp_replace(coin, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS coin,
                    upper(regexp_replace(currency, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS currency)
  FROM lake_bars WHERE isfinite(high) AND isfinite(low) AND isfinite(open) AND low > 0 AND open > 0 AND high >= low
), v AS (
  SELECT *, row_number() OVER (PARTITION BY coin, currency, time ORDER BY fetched_at DESC, high DESC, low DESC, open DESC) AS rn
  FROM t)
SELECT time, high, low, open, coin, currency, CAST(time AS DATE) AS dt FROM v WHERE rn = 1
"""

#: Hourly candles of the latest versions of all bars with sound prices.
HOURLY_CANDLES_SQL = """
SELECT date_trunc('hour', time) AS time, coin, currency, arg_min(open, time) AS open, max(high) AS high,
  min(low) AS low, count(*) AS n_bars
FROM (SELECT *, row_number() OVER (PARTITION BY coin, currency, time
        ORDER BY fetched_at DESC, high DESC, low DESC, open DESC) AS rn
      FROM lake_bars WHERE high > 0 AND low > 0 AND open > 0 AND high >= low)
WHERE rn = 1 GROUP BY date_trunc('hour', time), coin, currency
"""

#: Pairs listed at a full hour whose latest bar known by then is over a minute old.
STALE_PAIRS_SQL = """
WITH b AS (SELECT date_trunc('hour', min(time)) + INTERVAL 1 HOUR AS lo, date_trunc('hour', max(time)) AS hi FROM lake_bars),
a AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS as_of FROM b),
l AS (SELECT DISTINCT a.as_of, p.coin, p.currency FROM a JOIN pairs p
      ON p.added_at <= a.as_of AND (p.removed_at IS NULL OR p.removed_at > a.as_of)),
t AS (SELECT l.as_of, l.coin, l.currency, max(r.time) AS last_time FROM l LEFT JOIN lake_bars r
      ON r.coin = l.coin AND r.currency = l.currency AND r.fetched_at <= l.as_of GROUP BY l.as_of, l.coin, l.currency)
SELECT *, CAST(floor((epoch_us(as_of) - epoch_us(last_time)) / 60000000) AS BIGINT) AS minutes_old
FROM t WHERE last_time IS NULL OR last_time < as_of - INTERVAL 1 MINUTE
"""

#: Rows filed under another folder than their bar time.
MISFILED_SQL = """
SELECT time, coin, currency, slot, dt, hr,
  CAST((epoch(CAST(dt AS TIMESTAMP) + hr * INTERVAL 1 HOUR) - epoch(date_trunc('hour', time))) // 60 AS BIGINT)
    AS shift_minutes
FROM lake_bars
WHERE dt <> CAST(time AS DATE) OR hr <> hour(time)
"""

#: Files, rows, bar hours and time span per filing folder.
FOLDER_STATS_SQL = """
SELECT dt, hr, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
  count(DISTINCT date_trunc('hour', time)) AS n_bar_hours, min(time) AS first_time, max(time) AS last_time
FROM lake_bars GROUP BY dt, hr
"""

#: Minutes in the lake's span at which a listed pair has no bar.
MISSING_MINUTES_SQL = """
WITH b AS (SELECT min(time) AS lo, max(time) AS hi FROM lake_bars),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM b)
SELECT DISTINCT p.coin, p.currency, g.minute FROM grid g JOIN pairs p
  ON p.added_at <= g.minute AND (p.removed_at IS NULL OR p.removed_at > g.minute)
WHERE NOT EXISTS (SELECT 1 FROM lake_bars l WHERE l.coin = p.coin AND l.currency = p.currency AND l.time = g.minute)
"""

#: Maximal runs of consecutive missing minutes.
GAP_RUNS_SQL = f"""
WITH m AS ({MISSING_MINUTES_SQL}),
k AS (SELECT *, minute - row_number() OVER (PARTITION BY coin, currency ORDER BY minute) * INTERVAL 1 MINUTE AS grp
      FROM m)
SELECT coin, currency, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS n_minutes
FROM k GROUP BY coin, currency, grp
"""

#: Distinct bar times and their hour start.
HOUR_STARTS_SQL = """
SELECT DISTINCT time, date_trunc('hour', time) AS hour_start FROM lake_bars
"""

#: Distinct bar times and their UTC date.
BAR_DATES_SQL = """
SELECT DISTINCT time, CAST(time AS DATE) AS day FROM lake_bars
"""

#: Distinct slots and their folder keys.
SLOT_FOLDERS_SQL = """
SELECT DISTINCT slot, strftime(slot, '%Y-%m-%d') AS date_folder, strftime(slot, '%H') AS hour_folder,
  strftime(slot, '%Y-%m-%d-%H-%M') AS minute_stamp
FROM lake_bars
"""

#: Stored hourly rows beside a fresh rollup of the latest versions.
RECONCILE_SQL = f"""
WITH s AS (
  SELECT time, coin, currency, count(*) AS stored_rows, avg(avg_high_price) AS stored_high,
    avg(avg_low_price) AS stored_low, avg(avg_open_price) AS stored_open
  FROM hourly_history GROUP BY ALL
), f AS ({HOURLY_MEANS_OF_VERSIONS_SQL})
SELECT s.time, s.coin, s.currency, stored_rows, stored_high, stored_low, stored_open,
  f.avg_high_price AS new_high, f.avg_low_price AS new_low, f.avg_open_price AS new_open
FROM s JOIN f ON s.time = f.time AND s.coin = f.coin AND s.currency = f.currency
"""


#: Hourly means of every row filed in the busiest folder, by each row's own hour.
FOLDER_HOURLY_SQL = """
SELECT date_trunc('hour', time) AS time, coin, avg(high) AS avg_high_price, avg(low) AS avg_low_price,
  avg(open) AS avg_open_price, currency
FROM lake_bars
WHERE (dt, hr) IN (SELECT (dt, hr) FROM lake_bars GROUP BY dt, hr ORDER BY count(*) DESC, dt, hr LIMIT 1)
GROUP BY ALL
"""

#: The busiest folder grouped by coin only, first time's hour and least currency at it.
COIN_ONLY_SQL = """
WITH f AS (SELECT * FROM lake_bars
  WHERE (dt, hr) IN (SELECT (dt, hr) FROM lake_bars GROUP BY dt, hr ORDER BY count(*) DESC, dt, hr LIMIT 1))
SELECT date_trunc('hour', min(time)) AS time, coin, avg(high) AS avg_high_price, avg(low) AS avg_low_price,
  avg(open) AS avg_open_price,
  (SELECT min(currency) FROM f g WHERE g.coin = f.coin AND g.time = (SELECT min(time) FROM f h WHERE h.coin = f.coin))
    AS currency
FROM f GROUP BY coin
"""

#: The lake's bars in the minute-bar columns.
ALL_BARS_SQL = """
SELECT time, high, low, open, coin, currency FROM lake_bars
"""
