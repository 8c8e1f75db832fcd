"""Continuous load of newly landed lake bars into the minute table.

Each micro-batch is reduced to one version per bar key - the first to arrive,
by ``fetched_at``, and among copies fetched together the greatest high, low,
open - and appended. Bars later than every stored one are new for certain. Only
the others, which are late or come from a micro-batch repeated after a stop, are
looked up among the stored keys, so in ordinary running the table is never
searched and its growth costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators import versions
from quotelake.sources import warehouse


def load_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Add one micro-batch of lake rows to the minute table, each new key once."""
    first = versions.first_arrival(batch).persist()
    try:
        warehouse.append_later_minutes(spark, first, table)
    finally:
        first.unpersist()


def start_minute_load(
    spark: SparkSession,
    lake_stream: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream from the lake to the minute table ``table``."""
    warehouse.create_minute_table(spark, table)

    def each(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch.sparkSession, batch, table)

    writer = lake_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


#: Reference SQL (DuckDB dialect): the minute table after streaming the lake in
#: fetch order - each key's first-arriving version.
FIRST_ARRIVALS_SQL = """
SELECT time, high, low, open, coin, currency, CAST(time AS DATE) AS dt FROM (
  SELECT *, row_number() OVER (PARTITION BY coin, currency, time
    ORDER BY fetched_at, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM lake_bars) WHERE rn = 1
"""
