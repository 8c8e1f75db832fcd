"""Hourly means from a stream of lake rows, and the bars that come too late for them.

Every row meets a watermark: the greatest bar time of all rows that arrived
before it, less a delay. A row whose hour had ended by then is late. Each
micro-batch carries the greatest bar time on from the one before, so the rule
holds from row to row and doesn't depend on how the rows are cut into batches.

One pass over a batch gives two outputs: late rows go to their own table, all
others to a table of open hours. Once the watermark has passed an hour, its means
are computed from the first arrival of each bar and appended to the hourly table.

A batch that is repeated after a stop finds the same watermark, replaces its late
rows and adds no hour twice. Bars it adds again are equal to those already
there, of which one counts.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.timekeys import MICROS_PER_HOUR, MICROS_PER_MINUTE, hour_floor, utc_date
from quotelake.operators import versions
from quotelake.operators.rollup import hourly_rollup
from quotelake.sources import warehouse
from quotelake.sources.lake import insert_rows
from quotelake.sources.workspace import kept, session_conf

log = logging.getLogger(__name__)

#: Default lateness allowance: an hour is closed 70 minutes after its end.
DEFAULT_DELAY_MINUTES = 70

OPEN_DDL = "time TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, coin STRING, currency STRING, fetched_at TIMESTAMP, dt DATE"
OPEN_COLUMNS = ["time", "high", "low", "open", "coin", "currency", "fetched_at", "dt"]
LATE_DDL = "time TIMESTAMP, coin STRING, currency STRING, slot TIMESTAMP, fetched_at TIMESTAMP, lateness BIGINT, batch BIGINT"
LATE_COLUMNS = ["time", "coin", "currency", "slot", "fetched_at", "lateness"]


@dataclasses.dataclass(frozen=True)
class RollupTables:
    """Names of the tables that a streaming rollup keeps: bars of open hours, late rows, greatest bar times and hourly means."""

    open: str
    late: str
    clock: str
    hourly: str

    @classmethod
    def of(cls, database: str) -> RollupTables:
        return cls(*(f"{database}.{name}" for name in ("open_bars", "late_bars", "clock", "hourly")))

    def create(self, spark: SparkSession) -> None:
        """Create the tables that do not exist yet."""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.open} ({OPEN_DDL}) USING parquet PARTITIONED BY (dt)")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.late} ({LATE_DDL}) USING parquet PARTITIONED BY (batch)")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.clock} (greatest BIGINT, batch BIGINT) USING parquet PARTITIONED BY (batch)")
        warehouse.create_hourly_table(spark, self.hourly)


def arrival_watermarks(bars: DataFrame, delay_minutes: int = DEFAULT_DELAY_MINUTES, before: int | None = None) -> DataFrame:
    """Each row with ``watermark``: the greatest bar time among rows fetched strictly earlier, minus the delay.

    ``before`` is the greatest bar time (in microseconds) of what arrived before
    ``bars``. Rows arrive in ``fetched_at`` order. They are dealt out once, by ranges
    of the minute they arrive in. A running maximum within each minute and one over
    the minutes give the watermark of every row.
    """
    arrival, micros = F.unix_micros("fetched_at"), F.unix_micros("time")
    bucket = F.floor(arrival / F.lit(MICROS_PER_MINUTE)).alias("_bucket")
    per_bucket = bars.groupBy(bucket).agg(F.max(micros).alias("_bucket_max"))
    # One row per minute that a batch covers.
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bucket_max").over(across).alias("_before_buckets"))
    within = Window.partitionBy("_bucket").orderBy(arrival).rangeBetween(Window.unboundedPreceding, -1)
    dealt = bars.select("*", bucket).repartitionByRange("_bucket").withColumn("_before_in_bucket", F.max(micros).over(within))
    greatest = F.greatest("_before_in_bucket", "_before_buckets", F.lit(before).cast("bigint"))
    watermark = F.timestamp_micros(greatest - F.lit(delay_minutes * MICROS_PER_MINUTE))
    return dealt.join(F.broadcast(prefix), on="_bucket", how="left").select(
        *[dealt[c] for c in bars.columns], F.when(F.col("fetched_at").isNotNull(), watermark).alias("watermark")
    )


def microseconds_late() -> Column:
    """How long a row's hour had been over when it arrived; below zero or null if it was not."""
    return F.unix_micros("watermark") - F.unix_micros(hour_floor("time")) - F.lit(MICROS_PER_HOUR)


def store_means(spark: SparkSession, tables: RollupTables, start: int | None, end: int | None) -> None:
    """Append the means of the hours between two instants in microseconds; None leaves a side open."""
    bars, micros = spark.table(tables.open), F.unix_micros("time")
    # Each bound is also given on days, which spares the reader all other folders.
    if start is not None:
        bars = bars.where((micros >= start - start % MICROS_PER_HOUR) & (F.col("dt") >= F.lit(_day(start))))
    if end is not None:
        bars = bars.where((micros < end - end % MICROS_PER_HOUR) & (F.col("dt") <= F.lit(_day(end))))
    # Dealt out by hour and pair, a bar meets its copies and then the other bars of its mean.
    dealt = bars.withColumn("hour", hour_floor("time")).repartition("hour", "coin", "currency")
    with kept(hourly_rollup(versions.first_arrival(dealt, ["hour", *versions.KEY]))) as means:
        warehouse.append_hourly(spark, means, tables.hourly)


def _day(micros: int) -> dt.date:
    return dt.datetime.fromtimestamp(micros // 1_000_000, dt.timezone.utc).date()


def take_batch(bars: DataFrame, batch: int, tables: RollupTables, delay_minutes: int = DEFAULT_DELAY_MINUTES) -> None:
    """Take in the rows of micro-batch number ``batch`` and store the means of the hours that it closes."""
    spark, delay = bars.sparkSession, delay_minutes * MICROS_PER_MINUTE
    last = spark.table(tables.clock).where(F.col("batch") == batch - 1).first()
    before = last["greatest"] if last else None
    with kept(arrival_watermarks(bars, delay_minutes, before).withColumn("_late", microseconds_late())) as marked:
        found = marked.agg(F.max(F.unix_micros("time")).alias("greatest"), F.count_if(F.col("_late") >= 0).alias("late")).first()
        greatest = max((t for t in (before, found["greatest"]) if t is not None), default=None)
        late = marked.where(F.col("_late") >= 0).withColumn("lateness", F.expr("_late div 1000000"))
        clock = spark.createDataFrame([(greatest, batch)], "greatest bigint, batch bigint")
        on_time = marked.where(F.coalesce(F.col("_late") < 0, F.lit(True))).withColumn("dt", utc_date("time"))
        # Rows that arrive together are of the same days, so they are written where they are.
        insert_rows(spark, on_time, tables.open, OPEN_COLUMNS, ["dt"], ["coin", "currency", "time"], dealt=True)
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            late.select(*LATE_COLUMNS, F.lit(batch).cast("bigint").alias("batch")).write.insertInto(tables.late, overwrite=True)
            if greatest is not None:
                store_means(spark, tables, None if before is None else before - delay, greatest - delay)
            # Written last: the batch is done.
            clock.write.insertInto(tables.clock, overwrite=True)
        log.info("batch %d: %d rows dropped as late", batch, found["late"])


def start_hourly_rollup(
    spark: SparkSession,
    lake_stream: DataFrame,
    tables: RollupTables,
    checkpoint: str,
    delay_minutes: int = DEFAULT_DELAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Start the rollup of a stream of lake rows; without ``every`` it takes what is there and stops.

    Rows have to come in the order of ``fetched_at``, those of one instant in one batch.
    """
    tables.create(spark)

    def each(batch: DataFrame, number: int) -> None:
        take_batch(batch, number, tables, delay_minutes)

    writer = lake_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def close_open_hours(spark: SparkSession, tables: RollupTables) -> None:
    """Store the means of all hours that are still open, as at the end of a feed. Hours already stored stay as they are."""
    store_means(spark, tables, None, None)


# Reference SQL (DuckDB dialect) of the lateness rule over landed data and of
# the streaming rollup's final result, over the tables registered as views.

#: Each lake row with the watermark it met when rows arrive in fetch order.
ARRIVAL_WATERMARK_SQL = """
WITH a AS (SELECT fetched_at, max(time) AS tmax FROM lake_bars GROUP BY fetched_at),
b AS (SELECT fetched_at, max(tmax) OVER (ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 70 MINUTE AS wm FROM a)
SELECT l.*, b.wm FROM lake_bars l JOIN b USING (fetched_at)
"""

#: Rows whose hour had closed on arrival, with the lateness in whole seconds.
LATE_ROWS_SQL = f"""
SELECT time, coin, currency, slot, fetched_at,
  CAST((epoch_us(wm) - epoch_us(date_trunc('hour', time) + INTERVAL 1 HOUR)) // 1000000 AS BIGINT) AS lateness
FROM ({ARRIVAL_WATERMARK_SQL}) WHERE date_trunc('hour', time) + INTERVAL 1 HOUR <= wm
"""

#: Hourly means over the first arrival of each key among rows not late.
STREAMED_HOURLY_SQL = f"""
WITH kept AS (
  SELECT * FROM ({ARRIVAL_WATERMARK_SQL}) WHERE wm IS NULL OR date_trunc('hour', time) + INTERVAL 1 HOUR > wm
), f AS (
  SELECT *, row_number() OVER (PARTITION BY coin, currency, time
    ORDER BY fetched_at, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM kept)
SELECT date_trunc('hour', time) AS time, coin, avg(high) AS avg_high_price, avg(low) AS avg_low_price,
  avg(open) AS avg_open_price, currency
FROM f WHERE rn = 1 GROUP BY ALL
"""
