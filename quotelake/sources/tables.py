"""Read the project's tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one project table with its declared schema, so scans prune columns."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pairs")


def quote_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_responses")


def lake_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_bars")


def hourly_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_history")


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def tracked_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The live schedule's pair list in the columns of ``pairs``."""
    return read_table(spark, root, "tracked_pairs").withColumnRenamed("listing_id", "pair_id")


def service_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_answers")
