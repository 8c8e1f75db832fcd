"""Declared schemas of every table and payload the library reads or writes.

Every boundary uses a declared ``StructType`` so that no job depends on schema
inference, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: The configured pair list: one listing per row.
PAIRS = _struct(
    ("pair_id", T.LongType()),
    ("coin", T.StringType()),
    ("currency", T.StringType()),
    ("added_at", T.TimestampType()),
    ("removed_at", T.TimestampType()),
)

#: One row per HTTP fetch attempt of the quote service.
QUOTE_RESPONSES = _struct(
    ("response_id", T.LongType()),
    ("slot", T.TimestampType()),
    ("coin", T.StringType()),
    ("currency", T.StringType()),
    ("url", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("status_code", T.IntegerType()),
    ("body", T.StringType()),
    ("error", T.StringType()),
    ("attempt", T.IntegerType()),
)

#: A minute bar as the ingest shapes it, in the stored column order.
MINUTE_BAR = _struct(
    ("time", T.TimestampType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("open", T.DoubleType()),
    ("coin", T.StringType()),
    ("currency", T.StringType()),
)

#: A landed lake row: the bar, when it was fetched, and its filing folder.
LAKE_ROW = _struct(
    *[(f.name, f.dataType) for f in MINUTE_BAR.fields],
    ("slot", T.TimestampType()),
    ("fetched_at", T.TimestampType()),
    ("dt", T.DateType()),
    ("hr", T.IntegerType()),
)

#: The lake as stored by the original extractor, including its stray columns.
LAKE_STORED = _struct(
    *[(f.name, f.dataType) for f in LAKE_ROW.fields],
    ("source_file", T.StringType()),
    ("__index_level_0__", T.LongType()),
)

#: A row of the stored minute table.
MINUTE_TABLE = _struct(
    *[(f.name, f.dataType) for f in MINUTE_BAR.fields],
    ("dt", T.DateType()),
)

#: A row of the hourly table, in its stored column order.
HOURLY = _struct(
    ("time", T.TimestampType()),
    ("coin", T.StringType()),
    ("avg_high_price", T.DoubleType()),
    ("avg_low_price", T.DoubleType()),
    ("avg_open_price", T.DoubleType()),
    ("currency", T.StringType()),
)

#: A requested run of one of the three scheduled jobs.
RUN_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("job", T.StringType()),
    ("run_time", T.StringType()),
    ("currency", T.StringType()),
    ("requested_at", T.TimestampType()),
)

#: The pair list of the live schedule.
TRACKED_PAIRS = _struct(
    ("listing_id", T.LongType()),
    ("coin", T.StringType()),
    ("currency", T.StringType()),
    ("added_at", T.TimestampType()),
    ("removed_at", T.TimestampType()),
)

#: Recorded answers of the quote service, by the minute and URL they were asked for.
SERVICE_ANSWERS = _struct(
    ("answer_id", T.LongType()),
    ("slot", T.TimestampType()),
    ("url", T.StringType()),
    ("attempt", T.IntegerType()),
    ("answered_at", T.TimestampType()),
    ("status_code", T.IntegerType()),
    ("body", T.StringType()),
    ("error", T.StringType()),
)

#: What the quarantine of rejected responses holds.
QUARANTINE = _struct(
    ("response_id", T.LongType()),
    ("slot", T.TimestampType()),
    ("coin", T.StringType()),
    ("currency", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("reason", T.StringType()),
)

#: Table name to declared schema, for readers of a folder of tables.
TABLES = {
    "pairs": PAIRS,
    "quote_responses": QUOTE_RESPONSES,
    "lake_bars": LAKE_STORED,
    "hourly_history": HOURLY,
    "run_requests": RUN_REQUESTS,
    "tracked_pairs": TRACKED_PAIRS,
    "service_answers": SERVICE_ANSWERS,
}
