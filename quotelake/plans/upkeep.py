"""Jobs that keep current bars and mean prices up to date while hour folders arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.bars import LATEST_VERSIONS_SQL
from quotelake.sources import tables, upkeep
from quotelake.sources.workspace import run_database


def load_lake(spark: SparkSession, lake: DataFrame, names: upkeep.KeptTables, days: int = 10) -> None:
    """Load all folders of a lake in ascending order, those of ``days`` dates at a time."""
    names.create(spark)
    span = lake.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).first()
    day = span["first"]
    while day is not None and day <= span["last"]:
        following = day + dt.timedelta(days=days)
        upkeep.load_folders(spark, lake.where((F.col("dt") >= F.lit(day)) & (F.col("dt") < F.lit(following))), names)
        day = following


def current_bars_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Every change that arriving folders make to the table of current bars."""
    names = upkeep.KeptTables.of(run_database(spark, "current_bars_upkeep"))
    load_lake(spark, tables.lake_bars(spark, root), names)
    return spark.table(names.changes).select("dt", "hr", "change", "time", "coin", "currency", "high", "low", "open", "fetched_at")


def price_means_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Mean prices per hour, day and month from sums that are corrected hour by hour."""
    names = upkeep.KeptTables.of(run_database(spark, "price_means_upkeep"))
    load_lake(spark, tables.lake_bars(spark, root), names)
    return upkeep.period_means(spark.table(names.hours))


# Reference SQL (DuckDB dialect) of what the jobs return, over the tables as views.

#: Inserts and price updates per folder; a null price takes part as the least number.
BAR_CHANGES_SQL = """
WITH f AS (
  SELECT dt, hr, coin, currency, time, max({'f': fetched_at, 'h': coalesce(high, '-infinity'::DOUBLE),
    'l': coalesce(low, '-infinity'::DOUBLE), 'o': coalesce(open, '-infinity'::DOUBLE)}) AS v
  FROM lake_bars GROUP BY ALL
), r AS (SELECT *, max(v) OVER (PARTITION BY coin, currency, time ORDER BY dt, hr) AS after FROM f),
p AS (SELECT *, lag(after) OVER (PARTITION BY coin, currency, time ORDER BY dt, hr) AS before FROM r)
SELECT dt, hr, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change, time, coin, currency,
  nullif(after.h, '-infinity'::DOUBLE) AS high, nullif(after.l, '-infinity'::DOUBLE) AS low,
  nullif(after.o, '-infinity'::DOUBLE) AS open, after.f AS fetched_at
FROM p WHERE before IS NULL OR before.h <> after.h OR before.l <> after.l OR before.o <> after.o
"""

#: Means over the latest versions per hour, day and month.
PERIOD_MEANS_SQL = f"""
SELECT p.period, date_trunc(p.period, time) AS start, coin, currency, count(*) AS n_bars,
  avg(high) AS avg_high_price, avg(low) AS avg_low_price, avg(open) AS avg_open_price
FROM ({LATEST_VERSIONS_SQL}), (VALUES ('hour'), ('day'), ('month')) p(period)
GROUP BY ALL
"""
