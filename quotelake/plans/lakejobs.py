"""Jobs that write or reorganise the lake itself.

Each function takes a Spark session and the folder holding the project's
tables and returns what reads back after its write.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.timekeys import utc_date
from quotelake.operators import ingest
from quotelake.plans import params
from quotelake.schemas import LAKE_ROW, LAKE_STORED
from quotelake.sources import lake, tables
from quotelake.sources.workspace import run_database

log = logging.getLogger(__name__)

STORED_COLUMNS = [f.name for f in LAKE_STORED.fields]
ROW_COLUMNS = [f.name for f in LAKE_ROW.fields]


def lake_write(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored bars in date and hour folders of each bar's own time, and read them back."""
    table = f"{run_database(spark, 'lake_write')}.lake"
    bars = ingest.with_folder_keys(
        tables.lake_bars(spark, root).select("time", "high", "low", "open", "coin", "currency", "slot", "fetched_at")
    )
    lake.append_bars(spark, bars, table, skip_landed=False)
    return lake.read_lake(spark, table)


def lake_hour_scan(spark: SparkSession, root: str, day: _dt.date | None = None, hour: int | None = None) -> DataFrame:
    """Every row filed in one date and hour folder, in the declared columns."""
    stored = tables.lake_bars(spark, root)
    if day is None or hour is None:
        day, hour = params.busiest_folder(stored)
    return lake.scan_hour(stored, day, hour).select(*ROW_COLUMNS)


def create_stored_lake(spark: SparkSession, table: str) -> None:
    """A table of stored lake rows, every column kept, partitioned by the bar's UTC date."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE_STORED.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, bar_date DATE) USING parquet PARTITIONED BY (bar_date)")


def load_stored_lake(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append stored lake rows, partitioned by bar date and ordered by pair and time."""
    create_stored_lake(spark, table)
    keyed = rows.select(*STORED_COLUMNS).withColumn("bar_date", utc_date("time"))
    lake.insert_rows(spark, keyed, table, [*STORED_COLUMNS, "bar_date"], ["bar_date"], ["coin", "currency", "time"])


def expire_by_bar_date(spark: SparkSession, table: str, as_of: _dt.date, days: int = 30) -> list[_dt.date]:
    """Drop the bar-date partitions at or before ``as_of - days``; returns the dates dropped."""
    cutoff = as_of - _dt.timedelta(days=days)
    dates = [
        _dt.date.fromisoformat(spec["bar_date"])
        for spec in lake.partition_specs(spark, table)
        if _dt.date.fromisoformat(spec["bar_date"]) <= cutoff
    ]
    for d in dates:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (bar_date = DATE'{d.isoformat()}')")
    return sorted(dates)


def lake_retention(spark: SparkSession, root: str, as_of: _dt.date | None = None, days: int = 30) -> DataFrame:
    """Expire lake data older than ``days`` before ``as_of``, by each bar's own date.

    ``as_of`` defaults to the day after the lake's last bar, the day a daily
    retention run would process it. The dropped dates are logged.
    """
    stored = tables.lake_bars(spark, root)
    if as_of is None:
        as_of = params.day_after_last_bar(stored)
    table = f"{run_database(spark, 'lake_retention')}.stored_lake"
    load_stored_lake(spark, stored, table)
    dropped = expire_by_bar_date(spark, table, as_of, days)
    log.info("lake retention as of %s (%d days) dropped dates: %s", as_of, days, dropped)
    return spark.table(table).select(*STORED_COLUMNS)


def lake_compaction_of(spark: SparkSession, table: str, rows_per_file: int = 5_000_000, remove_old: bool = False) -> DataFrame:
    """Compact a stored-lake table partitioned by ``dt`` and ``hr`` and read its rows back."""
    lake.compact(spark, table, ["coin", "currency", "time"], rows_per_file=rows_per_file, remove_old=remove_old)
    return spark.table(table).select(*STORED_COLUMNS)


def stored_lake_by_folder_ddl(table: str) -> str:
    """DDL of a stored-lake table partitioned by its filing folder ``(dt, hr)``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE_STORED.fields if f.name not in ("dt", "hr"))
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}, dt DATE, hr INT) USING parquet PARTITIONED BY (dt, hr)"


def filing_columns() -> list[str]:
    """Column order of a stored-lake table partitioned by filing folder."""
    return [c for c in STORED_COLUMNS if c not in ("dt", "hr")] + ["dt", "hr"]



# Reference SQL (DuckDB dialect) stating what the lake jobs read back with
# their default parameters, over the tables registered as views.

#: The stored bars, refiled by their own UTC date and hour.
REFILED_BARS_SQL = """
SELECT time, high, low, open, coin, currency, slot, fetched_at,
  CAST(time AS DATE) AS dt, CAST(hour(time) AS INTEGER) AS hr
FROM lake_bars
"""

#: Rows of the busiest filing folder, declared columns.
BUSIEST_FOLDER_ROWS_SQL = """
SELECT time, high, low, open, coin, currency, slot, fetched_at, dt, hr FROM lake_bars
WHERE (dt, hr) IN (SELECT (dt, hr) FROM lake_bars GROUP BY dt, hr ORDER BY count(*) DESC, dt, hr LIMIT 1)
"""

#: Rows of the busiest filing folder, every stored column.
BUSIEST_FOLDER_STORED_SQL = """
SELECT * FROM lake_bars
WHERE (dt, hr) IN (SELECT (dt, hr) FROM lake_bars GROUP BY dt, hr ORDER BY count(*) DESC, dt, hr LIMIT 1)
"""

#: Every stored row as an import from plain folders files it.
IMPORTED_BARS_SQL = """
SELECT time, high, low, open, coin, currency,
  strptime(regexp_extract(source_file, '([0-9-]{16})[^/]*$', 1), '%Y-%m-%d-%H-%M') AS slot,
  source_file, CAST(time AS DATE) AS dt, CAST(hour(time) AS INTEGER) AS hr
FROM lake_bars
"""

#: Rows whose bar date is within 30 days before the day after the last bar.
RETAINED_ROWS_SQL = """
SELECT * FROM lake_bars
WHERE CAST(time AS DATE) > (SELECT max(CAST(time AS DATE)) FROM lake_bars) + 1 - 30
"""

#: Every stored row, unchanged.
ALL_STORED_ROWS_SQL = """
SELECT * FROM lake_bars
"""
