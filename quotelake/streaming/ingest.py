"""Continuous landing of fetch responses as minute bars.

The responses folder is read as a file stream with a declared schema. One query
gives both outputs: each body of a micro-batch is parsed once, then the last bar
of every accepted response goes to the lake and every rejected response to the
quarantine.

A query stopped at any point and restarted from its checkpoint repeats its last
micro-batch at most. Responses of it that are stored already are skipped in both
tables, so none is lost and none lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans.ingest import land_responses
from quotelake.schemas import QUOTE_RESPONSES
from quotelake.sources import lake


def read_responses(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The responses folder as a stream, with the declared response schema."""
    reader = spark.readStream.schema(QUOTE_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_ingest(
    responses: DataFrame, lake_table: str, quarantine_table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start landing a stream of responses; ``every`` is e.g. ``'1 minute'``.

    Without ``every`` it takes what is there and stops. Tables that don't exist
    yet are created.
    """
    lake.create_lake(responses.sparkSession, lake_table)
    lake.create_quarantine(responses.sparkSession, quarantine_table)

    def each(batch: DataFrame, _number: int) -> None:
        land_responses(batch.sparkSession, batch, lake_table, quarantine_table)

    writer = responses.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
