"""Jobs that load the stored minute and hourly tables.

Each function takes a Spark session and the folder holding the project's
tables, creates its tables in a fresh database under the shared folder, and
returns what reads back. Run times are text of the form ``YYYY-MM-DD HH:MM``;
when omitted, the run that processes the lake's busiest hour is used.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.timekeys import hour_floor, parse_run_time_text, previous_hour_of, utc_date
from quotelake.operators import rollup, versions
from quotelake.plans import params
from quotelake.sources import lake, tables, warehouse
from quotelake.sources.workspace import run_database

#: Minute past the hour at which the scheduled minute-table load runs.
MINUTE_LOAD_MINUTE = 5
#: Minute past the hour at which the scheduled hourly rollup runs.
ROLLUP_MINUTE = 10

_ONE_HOUR = _dt.timedelta(hours=1)


def _hour_known_at(lake_rows: DataFrame, run_time: str) -> tuple[_dt.datetime | None, DataFrame]:
    """The hour a run processes and the lake rows of that hour fetched before the run."""
    run_at = parse_run_time_text(run_time)
    if run_at is None:
        return None, lake_rows.limit(0)
    hour = previous_hour_of(run_at)
    rows = lake_rows.where(
        (F.col("time") >= F.lit(hour)) & (F.col("time") < F.lit(hour + _ONE_HOUR)) & (F.col("fetched_at") < F.lit(run_at))
    )
    return hour, rows


def minute_table_create(spark: SparkSession, root: str, day: _dt.date | None = None, hour: int | None = None) -> DataFrame:
    """Create the minute table from one filing folder, unless it already exists."""
    stored = tables.lake_bars(spark, root)
    if day is None or hour is None:
        day, hour = params.busiest_folder(stored)
    table = f"{run_database(spark, 'minute_table_create')}.minute"
    folder = lake.scan_hour(stored, day, hour).select("time", "high", "low", "open", "coin", "currency")
    warehouse.create_minute_table_from(spark, folder, table)
    return warehouse.read_minute(spark, table)


def load_folders(spark: SparkSession, lake_rows: DataFrame, table: str) -> None:
    """Load lake rows into the minute table as if folder by folder, in ascending order.

    Each key keeps the version of the earliest filing folder ``(dt, hr)`` that
    holds it; within that folder the last-written version. One aggregation does
    what a sequence of folder loads would, and keys already stored are skipped.
    """
    folder_rank = F.unix_date("dt").cast("long") * F.lit(24) + F.col("hr").cast("long")
    ranked = lake_rows.withColumn("_neg_folder", -folder_rank)
    chosen = versions.latest_version(ranked, carry=(), key=["coin", "currency", "time"], first=["_neg_folder"])
    warehouse.load_minute_rows(spark, chosen, table)


def minute_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every lake folder into a new minute table, each bar key once."""
    table = f"{run_database(spark, 'minute_table_load')}.minute"
    load_folders(spark, tables.lake_bars(spark, root), table)
    return warehouse.read_minute(spark, table)


def load_hour(spark: SparkSession, lake_rows: DataFrame, table: str, run_time: str) -> None:
    """One scheduled run of the minute-table job: add the previous hour's bars known by then to ``table``."""
    _, rows = _hour_known_at(lake_rows, run_time)
    warehouse.load_minute_rows(spark, versions.latest_version(rows), table)


def append_hour(
    spark: SparkSession, lake_rows: DataFrame, table: str, run_time: str, also_stored: DataFrame | None = None
) -> None:
    """One scheduled run of the rollup job: add the previous hour's means to ``table``, unless stored already."""
    warehouse.append_hourly(spark, rollup_hour(lake_rows, run_time), table, also_stored=also_stored)


def run_schedule(
    spark: SparkSession, lake_rows: DataFrame, minute_table: str, hourly_table: str, also_stored: DataFrame | None = None
) -> None:
    """Store what both scheduled jobs would have, had they run after every hour of the lake.

    Which run sees a bar depends on the bar alone: it belongs to the run of its
    own hour and counts if it was fetched before that run. So all hours are
    worked through at once, in one pass for each table.
    """

    def in_time(minute: int) -> DataFrame:
        run_at = hour_floor("time") + F.expr(f"INTERVAL {60 + minute} MINUTE")
        return versions.latest_version(lake_rows.where(F.col("fetched_at") < run_at))

    warehouse.load_minute_rows(spark, in_time(MINUTE_LOAD_MINUTE), minute_table)
    warehouse.append_hourly(spark, rollup.hourly_rollup(in_time(ROLLUP_MINUTE)), hourly_table, also_stored=also_stored)


def hourly_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table after both scheduled jobs have run for every hour of the lake."""
    stored, database = tables.hourly_history(spark, root), run_database(spark, "hourly_schedule")
    run_schedule(spark, tables.lake_bars(spark, root), f"{database}.minute", f"{database}.hourly", also_stored=stored)
    return stored.unionByName(warehouse.read_hourly(spark, f"{database}.hourly"))


def minute_table_hourly_load(spark: SparkSession, root: str, run_time: str | None = None) -> DataFrame:
    """The scheduled minute-table job for one run time: add the previous hour's new keys."""
    stored = tables.lake_bars(spark, root)
    if run_time is None:
        run_time = params.run_time_text(params.busiest_hour(stored), MINUTE_LOAD_MINUTE)
    table = f"{run_database(spark, 'minute_table_hourly_load')}.minute"
    load_hour(spark, stored, table, run_time)
    return warehouse.read_minute(spark, table)


def hour_chunks(first: _dt.datetime, last: _dt.datetime, hours: int) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """Consecutive ``[start, end)`` ranges of ``hours`` hours covering ``first`` to ``last`` inclusive."""
    out, start, stop = [], first, last + _ONE_HOUR
    while start < stop:
        end = min(start + _dt.timedelta(hours=hours), stop)
        out.append((start, end))
        start = end
    return out


#: Hours of lake data that a backfill loads in one job, and repeats after a stop.
BACKFILL_HOURS = 7 * 24


def run_resumable(
    spark: SparkSession, table: str, first: _dt.datetime, last: _dt.datetime, run_id: str | None,
    load: Callable[[_dt.datetime, _dt.datetime], None], chunk_hours: int = BACKFILL_HOURS,
) -> None:
    """Call ``load`` for consecutive ranges of the hours ``first`` to ``last`` (inclusive).

    Finished ranges are recorded under ``run_id`` in a progress table next to
    ``table``. A run started again with the same id leaves them out; any other
    run works through all its hours, so it picks up rows that came late.
    """
    run_id = run_id or uuid.uuid4().hex
    progress = f"{table}_progress"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {progress} (run_id STRING, start BIGINT, until BIGINT) USING parquet")
    # Seconds since 1970, which mean the same in every time zone; one row per range of this run.
    done = {(r["start"], r["until"]) for r in spark.table(progress).where(F.col("run_id") == run_id).collect()}
    for start, end in hour_chunks(first, last, chunk_hours):
        key = (int(start.timestamp()), int(end.timestamp()))
        if key not in done:
            load(start, end)
            spark.createDataFrame([(run_id, *key)], "run_id string, start bigint, until bigint").write.insertInto(progress)


def backfill_minute_table(
    spark: SparkSession, lake_rows: DataFrame, table: str, first: _dt.datetime, last: _dt.datetime,
    run_id: str | None = None, chunk_hours: int = BACKFILL_HOURS,
) -> None:
    """Load the hours ``first`` to ``last`` (inclusive) of the lake into the minute table.

    Keys already stored keep their row. See :func:`run_resumable` for restarts.
    """

    def load(start: _dt.datetime, end: _dt.datetime) -> None:
        rows = lake_rows.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
        warehouse.load_minute_rows(spark, versions.latest_version(rows), table)

    warehouse.create_minute_table(spark, table)
    run_resumable(spark, table, first, last, run_id, load, chunk_hours)


def backfill_hourly_table(
    spark: SparkSession, lake_rows: DataFrame, table: str, first: _dt.datetime, last: _dt.datetime,
    run_id: str | None = None, chunk_hours: int = BACKFILL_HOURS,
) -> None:
    """Append the hourly means of the hours ``first`` to ``last`` (inclusive), skipping stored keys."""

    def load(start: _dt.datetime, end: _dt.datetime) -> None:
        rows = lake_rows.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
        warehouse.append_hourly(spark, rollup.hourly_rollup(versions.latest_version(rows)), table)

    warehouse.create_hourly_table(spark, table)
    run_resumable(spark, table, first, last, run_id, load, chunk_hours)


def _lake_hour_span(lake_rows: DataFrame) -> tuple[_dt.datetime, _dt.datetime]:
    row = lake_rows.agg(
        F.unix_seconds(hour_floor(F.min("time"))).alias("lo"), F.unix_seconds(hour_floor(F.max("time"))).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        raise ValueError("the lake is empty")
    return _utc(row["lo"]), _utc(row["hi"])


def _utc(seconds: int) -> _dt.datetime:
    return _dt.datetime.fromtimestamp(seconds, tz=_dt.timezone.utc)


def minute_table_backfill(
    spark: SparkSession, root: str, first_hour: _dt.datetime | None = None, last_hour: _dt.datetime | None = None
) -> DataFrame:
    """Load a range of lake hours (default: all) into a new minute table, one row per key."""
    stored = tables.lake_bars(spark, root)
    if first_hour is None or last_hour is None:
        lo, hi = _lake_hour_span(stored)
        first_hour, last_hour = first_hour or lo, last_hour or hi
    table = f"{run_database(spark, 'minute_table_backfill')}.minute"
    backfill_minute_table(spark, stored, table, first_hour, last_hour)
    return warehouse.read_minute(spark, table)


def rollup_hour(lake_rows: DataFrame, run_time: str) -> DataFrame:
    """Hourly means of the hour a run processes, over the versions known at run time."""
    hour, rows = _hour_known_at(lake_rows, run_time)
    hourly = rollup.hourly_rollup(versions.latest_version(rows))
    if hour is not None:
        hourly = hourly.withColumn("time", F.lit(hour).cast("timestamp"))
    return hourly


def hourly_rollup_run(spark: SparkSession, root: str, run_time: str | None = None) -> DataFrame:
    """The scheduled hourly rollup for one run time; rows of keys already stored are not appended.

    The stored hourly table is read where it lies; the rows this run appends
    go to a new table. Returns the rows computed for the hour.
    """
    stored = tables.lake_bars(spark, root)
    if run_time is None:
        run_time = params.run_time_text(params.busiest_hour(stored), ROLLUP_MINUTE)
    table = f"{run_database(spark, 'hourly_rollup_run')}.hourly"
    append_hour(spark, stored, table, run_time, also_stored=tables.hourly_history(spark, root))
    return rollup_hour(stored, run_time)


def _hourly_copy(spark: SparkSession, root: str, label: str) -> str:
    """A new hourly table holding the stored hourly rows as they are, repeats kept."""
    table = f"{run_database(spark, label)}.hourly"
    warehouse.append_hourly(spark, tables.hourly_history(spark, root), table, skip_existing=False)
    return table


def hourly_table_append(spark: SparkSession, root: str, skip_existing: bool = True) -> DataFrame:
    """Append a fresh rollup of the whole lake to the hourly table, skipping stored keys.

    The stored hourly rows are read where they lie; the appended rows go to a
    date-partitioned table in this run's database. The hourly table afterwards
    is both together.
    """
    stored = tables.hourly_history(spark, root)
    table = f"{run_database(spark, 'hourly_table_append')}.hourly"
    fresh = rollup.hourly_rollup(versions.latest_version(tables.lake_bars(spark, root)))
    warehouse.append_hourly(spark, fresh, table, skip_existing=skip_existing, also_stored=stored if skip_existing else None)
    return stored.unionByName(warehouse.read_hourly(spark, table))


def hourly_rollup_backfill(
    spark: SparkSession, root: str, first_hour: _dt.datetime | None = None, last_hour: _dt.datetime | None = None
) -> DataFrame:
    """Roll a range of lake hours (default: all) into a new hourly table, one version per bar."""
    stored = tables.lake_bars(spark, root)
    if first_hour is None or last_hour is None:
        lo, hi = _lake_hour_span(stored)
        first_hour, last_hour = first_hour or lo, last_hour or hi
    table = f"{run_database(spark, 'hourly_rollup_backfill')}.hourly"
    backfill_hourly_table(spark, stored, table, first_hour, last_hour)
    return warehouse.read_hourly(spark, table)


def hourly_day_restate(spark: SparkSession, root: str, day: _dt.date | None = None) -> DataFrame:
    """Recompute one day of the hourly table from the lake and replace exactly that day."""
    stored = tables.lake_bars(spark, root)
    if day is None:
        day = params.busiest_day(stored)
    table = _hourly_copy(spark, root, "hourly_day_restate")
    start = _dt.datetime.combine(day, _dt.time(), tzinfo=_dt.timezone.utc)
    rows = stored.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(start + _dt.timedelta(days=1))))
    fresh = rollup.hourly_rollup(versions.latest_version(rows)).where(utc_date("time") == F.lit(day))
    warehouse.restate_day(spark, fresh, table, day)
    return warehouse.read_hourly(spark, table)


# Reference SQL (DuckDB dialect) stating what the table jobs read back with
# their default parameters, over the tables registered as views.

_VERSION_ORDER = "fetched_at DESC, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST"

#: The busiest filing folder (most rows, then earliest).
BUSIEST_FOLDER_SQL = """
SELECT dt, hr FROM lake_bars GROUP BY dt, hr ORDER BY count(*) DESC, dt, hr LIMIT 1
"""

#: The busiest bar hour (most rows, then earliest).
BUSIEST_HOUR_SQL = """
SELECT date_trunc('hour', time) AS h FROM lake_bars GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
"""

#: Minute table built from the busiest folder, repeats kept.
MINUTE_TABLE_FROM_FOLDER_SQL = f"""
SELECT time, high, low, open, coin, currency, CAST(time AS DATE) AS dt
FROM lake_bars WHERE (dt, hr) IN (SELECT (dt, hr) FROM ({BUSIEST_FOLDER_SQL}))
"""

#: Minute table loaded folder by folder: earliest folder's latest version per key.
MINUTE_TABLE_BY_FOLDER_SQL = """
SELECT time, high, low, open, coin, currency, CAST(time AS DATE) AS dt FROM (
  SELECT *, row_number() OVER (PARTITION BY coin, currency, time
    ORDER BY dt, hr, fetched_at DESC, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM lake_bars) WHERE rn = 1
"""

#: Latest version per key over the whole lake, as minute-table rows.
MINUTE_TABLE_OF_VERSIONS_SQL = f"""
SELECT time, high, low, open, coin, currency, CAST(time AS DATE) AS dt FROM (
  SELECT *, row_number() OVER (PARTITION BY coin, currency, time ORDER BY {_VERSION_ORDER}) AS rn
  FROM lake_bars) WHERE rn = 1
"""

#: The busiest hour's bars known five minutes into the following hour.
MINUTE_TABLE_ONE_RUN_SQL = f"""
WITH h AS ({BUSIEST_HOUR_SQL})
SELECT time, high, low, open, coin, currency, CAST(time AS DATE) AS dt FROM (
  SELECT l.*, row_number() OVER (PARTITION BY coin, currency, time ORDER BY {_VERSION_ORDER}) AS rn
  FROM lake_bars l, h
  WHERE l.time >= h.h AND l.time < h.h + INTERVAL 1 HOUR AND l.fetched_at < h.h + INTERVAL 65 MINUTE)
WHERE rn = 1
"""

#: Hourly means of the busiest hour's bars known ten minutes into the following hour.
HOURLY_ONE_RUN_SQL = f"""
WITH h AS ({BUSIEST_HOUR_SQL}),
v AS (
  SELECT l.*, h.h, row_number() OVER (PARTITION BY coin, currency, time ORDER BY {_VERSION_ORDER}) AS rn
  FROM lake_bars l, h
  WHERE l.time >= h.h AND l.time < h.h + INTERVAL 1 HOUR AND l.fetched_at < h.h + INTERVAL 70 MINUTE)
SELECT h AS time, coin, avg(high) AS avg_high_price, avg(low) AS avg_low_price, avg(open) AS avg_open_price,
  currency
FROM v WHERE rn = 1 GROUP BY h, coin, currency
"""

#: Hourly means of the latest versions of every bar.
_FRESH_HOURLY_SQL = f"""
SELECT date_trunc('hour', time) AS time, coin, avg(high) AS avg_high_price, avg(low) AS avg_low_price,
  avg(open) AS avg_open_price, currency
FROM (SELECT *, row_number() OVER (PARTITION BY coin, currency, time ORDER BY {_VERSION_ORDER}) AS rn
      FROM lake_bars) WHERE rn = 1 GROUP BY ALL
"""

#: The stored hourly rows plus, for other keys, means of the bars fetched within 70 minutes of their hour's start.
HOURLY_AFTER_SCHEDULE_SQL = f"""
SELECT time, coin, avg_high_price, avg_low_price, avg_open_price, currency FROM hourly_history
UNION ALL
SELECT f.* FROM (
  SELECT date_trunc('hour', time) AS time, coin, avg(high) AS avg_high_price, avg(low) AS avg_low_price,
    avg(open) AS avg_open_price, currency
  FROM (SELECT *, row_number() OVER (PARTITION BY coin, currency, time ORDER BY {_VERSION_ORDER}) AS rn
        FROM lake_bars WHERE fetched_at < date_trunc('hour', time) + INTERVAL 70 MINUTE) WHERE rn = 1 GROUP BY ALL) f
WHERE NOT EXISTS (SELECT 1 FROM hourly_history s
                  WHERE s.time = f.time AND s.coin = f.coin AND s.currency = f.currency)
"""

#: The stored hourly rows plus fresh rows of keys not stored.
HOURLY_AFTER_APPEND_SQL = f"""
SELECT time, coin, avg_high_price, avg_low_price, avg_open_price, currency FROM hourly_history
UNION ALL
SELECT f.* FROM ({_FRESH_HOURLY_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM hourly_history s
                  WHERE s.time = f.time AND s.coin = f.coin AND s.currency = f.currency)
"""

#: The stored hourly rows with the busiest day replaced by a fresh rollup of it.
HOURLY_AFTER_RESTATE_SQL = f"""
WITH d AS (SELECT CAST(time AS DATE) AS d FROM lake_bars GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT time, coin, avg_high_price, avg_low_price, avg_open_price, currency FROM hourly_history
WHERE CAST(time AS DATE) <> (SELECT d FROM d)
UNION ALL
SELECT * FROM ({_FRESH_HOURLY_SQL}) WHERE CAST(time AS DATE) = (SELECT d FROM d)
"""
