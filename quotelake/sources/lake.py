"""The Parquet lake of minute bars: write, scan, expire, compact.

The lake is an append-only table partitioned by ``dt`` and ``hr``, the UTC
date and hour of each bar's own time, so an hour's bars sit in one folder
whatever run fetched them. Each row also carries ``slot``, ``fetched_at`` and
the ``response_id`` it was landed from (null for bars from elsewhere);
readers choose one version per key (see :mod:`quotelake.operators.versions`).

Writes range-partition the rows by ``(dt, hr, coin, currency, time)`` before
the partitioned write: each task covers a contiguous slice of folders, so a
batch produces a few large, coin-ordered files per folder instead of one
small file per task and folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.timekeys import utc_date, utc_hour
from quotelake.schemas import LAKE_STORED, MINUTE_BAR
from quotelake.sources.workspace import hadoop_path, parquet_write_settings, path_exists, session_conf

#: Column order of the lake table: data columns, then the partition columns.
LAKE_COLUMNS = [
    "time", "high", "low", "open", "coin", "currency", "slot", "fetched_at", "response_id", "dt", "hr",
]
LAKE_DDL = (
    "time TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, coin STRING, currency STRING, "
    "slot TIMESTAMP, fetched_at TIMESTAMP, response_id BIGINT, dt DATE, hr INT"
)
#: What readers of the lake see.
LAKE_READ_COLUMNS = ["time", "high", "low", "open", "coin", "currency", "slot", "fetched_at", "dt", "hr"]

#: The quarantine of rejected responses.
QUARANTINE_DDL = (
    "response_id BIGINT, slot TIMESTAMP, coin STRING, currency STRING, fetched_at TIMESTAMP, "
    "reason STRING, day DATE"
)
QUARANTINE_COLUMNS = ["response_id", "slot", "coin", "currency", "fetched_at", "reason", "day"]


def create_lake(spark: SparkSession, table: str) -> None:
    """Create the lake table if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LAKE_DDL}) USING parquet PARTITIONED BY (dt, hr)")


def create_quarantine(spark: SparkSession, table: str) -> None:
    """Create the quarantine table (partitioned by UTC day of slot) if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({QUARANTINE_DDL}) USING parquet PARTITIONED BY (day)")


def _ordered_for_write(rows: DataFrame, partition_cols: list[str], order_cols: list[str]) -> DataFrame:
    keys = [*partition_cols, *order_cols]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def insert_rows(spark: SparkSession, rows: DataFrame, table: str, columns: list[str],
                partition_cols: list[str], order_cols: list[str], replace: bool = False, dealt: bool = False) -> None:
    """Append rows to a partitioned catalog table, range-partitioned and ordered.

    With ``replace`` they take the place of what their partitions hold; others stay untouched.
    ``dealt`` rows are range-partitioned already, so they are ordered and written where they are.
    """
    if dealt:
        ordered = rows.select(*columns).sortWithinPartitions(*partition_cols, *order_cols)
    else:
        ordered = _ordered_for_write(rows.select(*columns), partition_cols, order_cols)
    with session_conf(spark, parquet_write_settings() | {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ordered.write.insertInto(table, overwrite=replace)


def _touched(existing: DataFrame, incoming: DataFrame, partition_cols: list[str]) -> DataFrame:
    # Restrict the stored side to the partitions the batch writes. Those are few, so
    # they are sent to the stored rows, which would else all be shuffled for each batch.
    # Rows without a partition value never match; their one folder is always read.
    unfiled = existing.where(reduce(Column.__or__, (F.col(c).isNull() for c in partition_cols)))
    return existing.join(F.broadcast(incoming.select(*partition_cols).distinct()), on=partition_cols, how="left_semi").unionByName(unfiled)


def append_bars(spark: SparkSession, bars: DataFrame, table: str, skip_landed: bool = True) -> None:
    """Append lake rows (``LAKE_COLUMNS``; ``response_id`` may be absent).

    With ``skip_landed``, rows whose ``response_id`` is already in the lake are
    left out, so landing the same responses again adds nothing. The check reads
    only the partitions the batch touches.
    """
    create_lake(spark, table)
    if "response_id" not in bars.columns:
        bars = bars.withColumn("response_id", F.lit(None).cast("bigint"))
    rows = bars.select(*LAKE_COLUMNS)
    if skip_landed:
        landed = _touched(spark.table(table), rows, ["dt", "hr"]).select("response_id").where(
            F.col("response_id").isNotNull()
        )
        rows = rows.join(landed.distinct(), on="response_id", how="left_anti").select(*LAKE_COLUMNS)
    insert_rows(spark, rows, table, LAKE_COLUMNS, ["dt", "hr"], ["coin", "currency", "time"])


def append_quarantine(spark: SparkSession, rejected: DataFrame, table: str) -> None:
    """Append rejected responses with their reason, skipping responses already quarantined."""
    create_quarantine(spark, table)
    rows = rejected.withColumn("day", utc_date("slot")).select(*QUARANTINE_COLUMNS)
    stored = _touched(spark.table(table), rows, ["day"]).select("response_id", "reason").distinct()
    rows = rows.join(stored, on=["response_id", "reason"], how="left_anti").select(*QUARANTINE_COLUMNS)
    insert_rows(spark, rows, table, QUARANTINE_COLUMNS, ["day"], ["coin", "currency", "slot"])


def read_lake(spark: SparkSession, table: str) -> DataFrame:
    """The lake's rows as readers see them."""
    return spark.table(table).select(*LAKE_READ_COLUMNS)


def scan_hour(lake: DataFrame, day: _dt.date, hour: int) -> DataFrame:
    """Rows filed in folder ``(day, hour)``; on a partitioned lake only that folder is read."""
    return lake.where((F.col("dt") == F.lit(day)) & (F.col("hr") == F.lit(hour)))


def lake_partitions(spark: SparkSession, table: str) -> DataFrame:
    """``dt, hr`` of every partition the catalog holds for the lake."""
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    spec = F.col("partition")
    return parts.select(
        F.regexp_extract(spec, r"dt=([^/]+)", 1).cast("date").alias("dt"),
        F.regexp_extract(spec, r"hr=([0-9]+)", 1).cast("int").alias("hr"),
    )


def expire(spark: SparkSession, table: str, as_of: _dt.date, days: int = 30) -> list[_dt.date]:
    """Drop the lake partitions whose date is ``as_of - days`` or earlier.

    A bar is kept when its UTC date is later than ``as_of`` minus ``days``. The
    partitions are dropped through the catalog, which deletes a managed table's
    files. Returns the dates dropped.
    """
    cutoff = as_of - _dt.timedelta(days=days)
    expired = lake_partitions(spark, table).where(F.col("dt") <= F.lit(cutoff)).collect()
    for row in expired:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (dt = DATE'{row['dt']}', hr = {row['hr']})")
    return sorted({row["dt"] for row in expired})


def register_folder(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Expose one folder's Parquet files as an unmanaged table with the schema found in them.

    Nothing is copied: the table points at the folder. A folder that does not
    exist gives an empty table of the stored lake schema.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LAKE_STORED)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} USING parquet "
        f"OPTIONS (path '{folder}', pathGlobFilter '*.parquet')"
    )
    return spark.table(table)


#: Columns of a lake taken over from plain folders, and what a file's place tells about its rows.
IMPORTED_DDL = (
    "time TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, coin STRING, currency STRING, "
    "slot TIMESTAMP, source_file STRING, dt DATE, hr INT"
)
IMPORTED_COLUMNS = ["time", "high", "low", "open", "coin", "currency", "slot", "source_file", "dt", "hr"]
#: Place of a file from the folder ``raw`` on, and the minute in a name like ``2026-11-02-05-10-quotes.parquet``.
FILE_PLACE, FILE_MINUTE = r"(raw/[^/]+/[^/]+/[^/]+)$", r"/([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})[^/]*$"


def hour_folders(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> list[str]:
    """Existing folders ``<root>/raw/<YYYY-MM-DD>/<HH>`` from ``first`` to ``last``, both like ``2026-11-02/05`` and included."""
    fs, pattern = hadoop_path(spark, f"{root.rstrip('/')}/raw/*/*")
    found = [status.getPath().toString() for status in fs.globStatus(pattern) or [] if status.isDirectory()]
    named = {"/".join(path.split("/")[-2:]): path for path in found}
    return [named[hour] for hour in sorted(named) if (first or "") <= hour and (last is None or hour <= last)]


def read_minute_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Bars of plain hour folders with one file per minute, with the minute and path that the file's name tells.

    Only the declared columns are read. ``dt`` and ``hr`` come from the bar's own
    time, ``slot`` is null where a name tells no minute.
    """
    if not folders:
        return spark.createDataFrame([], IMPORTED_DDL)
    files = spark.read.schema(MINUTE_BAR).option("pathGlobFilter", "*.parquet").parquet(*folders)
    path = F.col("_metadata.file_path")
    minute = F.concat(F.regexp_extract(path, FILE_MINUTE, 1), F.lit(" +0000"))
    return files.select(
        *(f.name for f in MINUTE_BAR),
        F.try_to_timestamp(minute, F.lit("yyyy-MM-dd-HH-mm Z")).alias("slot"),
        F.regexp_extract(path, FILE_PLACE, 1).alias("source_file"),
        utc_date("time").alias("dt"),
        utc_hour("time").alias("hr"),
    )


def import_minute_files(
    spark: SparkSession, root: str, table: str, first: str | None = None, last: str | None = None
) -> None:
    """Append the bars filed in plain hour folders below ``root`` to the lake ``table``, partitioned by ``dt`` and ``hr``.

    ``first`` and ``last`` name hour folders like ``2026-11-02/05``; an hour
    without a folder adds nothing. Files that the table has already are left out,
    so an import that stopped can simply be run again.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({IMPORTED_DDL}) USING parquet PARTITIONED BY (dt, hr)")
    bars = read_minute_files(spark, hour_folders(spark, root, first, last))
    known = spark.table(table).select("source_file").distinct()
    insert_rows(
        spark, bars.join(known, "source_file", "left_anti"), table, IMPORTED_COLUMNS, ["dt", "hr"], ["coin", "currency", "time"]
    )


def partition_specs(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Every partition of a catalog table as a ``{column: value}`` mapping."""
    specs = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        specs.append(dict(part.split("=", 1) for part in row["partition"].split("/")))
    return specs


def _spec_sql(spec: dict[str, str], types: dict[str, str]) -> str:
    def lit(col: str, value: str) -> str:
        return f"DATE'{value}'" if types.get(col) == "date" else (
            value if types.get(col) in ("int", "bigint") else f"'{value}'"
        )

    return ", ".join(f"{c} = {lit(c, v)}" for c, v in spec.items())


def partition_location(spark: SparkSession, table: str, spec_sql: str) -> str:
    """Storage location of one partition, as the catalog records it."""
    info = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({spec_sql})")
    rows = info.where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def compact(
    spark: SparkSession,
    table: str,
    order_cols: list[str],
    rows_per_file: int = 5_000_000,
    remove_old: bool = False,
) -> list[str]:
    """Rewrite a partitioned table's files into a few large, ordered files per partition.

    One job reads the table and writes every partition anew under a fresh
    folder, range-partitioned so each output file holds at most about
    ``rows_per_file`` rows of one partition's sorted slice. A task writes some
    eight partitions or fewer, so many of them are written at once. Only after that job
    has committed does each partition's location switch in the catalog, so a
    reader sees either the old or the new files of a partition, never both.
    Rows and values are unchanged. With ``remove_old`` the superseded files are
    deleted afterwards; pass it only for tables this run created.
    Returns the superseded partition locations.
    """
    part_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    types = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    specs = partition_specs(spark, table)
    if not specs:
        return []
    old = {tuple(s.items()): partition_location(spark, table, _spec_sql(s, types)) for s in specs}
    base = old[next(iter(old))].rsplit("/", len(part_cols))[0]
    new_root = f"{base}/_compacted_{uuid.uuid4().hex[:12]}"
    n_rows = spark.table(table).count()
    n_tasks = max(-(-n_rows // rows_per_file), -(-len(specs) // 8))
    data = spark.table(table).repartitionByRange(n_tasks, *part_cols, *order_cols).sortWithinPartitions(
        *part_cols, *order_cols
    )
    with session_conf(spark, parquet_write_settings()):
        data.write.partitionBy(*part_cols).parquet(new_root)
    for spec in specs:
        folder = "/".join(f"{c}={v}" for c, v in spec.items())
        spark.sql(f"ALTER TABLE {table} PARTITION ({_spec_sql(spec, types)}) SET LOCATION '{new_root}/{folder}'")
    spark.catalog.refreshTable(table)
    superseded = list(old.values())
    if remove_old:
        for location in superseded:
            fs, p = hadoop_path(spark, location)
            fs.delete(p, True)
    return superseded
