"""Data-quality and operations reports over the lake and the fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import payload
from quotelake.functions.timekeys import (
    folder_hour_start,
    hour_floor,
    minute_floor,
    utc_date,
    utc_hour,
)

#: Reasons a landed bar is quarantined, in the order they are tested.
NULL_PRICE = "null_price"
NONPOSITIVE_PRICE = "nonpositive_price"
HIGH_BELOW_LOW = "high_below_low"
NOT_FINITE = "not_finite"


def _whole_units(micros, unit: int):
    # Floor division of a non-negative microsecond count, kept in integers.
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def price_fault() -> Column:
    """The first price check that a bar fails, or null."""
    h, l, o = F.col("high"), F.col("low"), F.col("open")
    return (
        F.when(h.isNull() | l.isNull() | o.isNull(), F.lit(NULL_PRICE))
        .when((h <= 0) | (l <= 0) | (o <= 0), F.lit(NONPOSITIVE_PRICE))
        .when(h < l, F.lit(HIGH_BELOW_LOW))
    )


def bar_fault() -> Column:
    """As :func:`price_fault`, for prices that may also be infinite or not a number."""
    odd = [F.isnan(c) | (F.abs(c) == float("inf")) for c in ("high", "low", "open")]
    return F.when(odd[0] | odd[1] | odd[2], F.lit(NOT_FINITE)).otherwise(price_fault())


def bar_quality_check(lake: DataFrame) -> DataFrame:
    """Landed bars whose prices cannot be right, with the first failing reason."""
    flagged = lake.withColumn("reason", price_fault()).where(F.col("reason").isNotNull())
    return flagged.select("time", "coin", "currency", "fetched_at", "high", "low", "open", "reason")


def misfiled_bars(lake: DataFrame) -> DataFrame:
    """Lake rows filed under a folder other than their bar time's UTC date and hour."""
    wrong = (F.col("dt") != utc_date("time")) | (F.col("hr") != utc_hour("time"))
    shift = F.unix_micros(folder_hour_start("dt", "hr")) - F.unix_micros(hour_floor("time"))
    return lake.where(wrong).select(
        "time",
        "coin",
        "currency",
        "slot",
        "dt",
        "hr",
        (shift / F.lit(60_000_000)).cast("long").alias("shift_minutes"),
    )


def lake_folder_stats(lake: DataFrame) -> DataFrame:
    """Per filing folder: distinct files, rows, distinct bar hours, first and last bar time."""
    return lake.groupBy("dt", "hr").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(hour_floor("time")).alias("n_bar_hours"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def late_fetches(responses: DataFrame) -> DataFrame:
    """Fetches answered in a later UTC minute than their slot, with the delay in seconds."""
    late = responses.where(minute_floor("fetched_at") > minute_floor("slot"))
    delay = _whole_units(F.unix_micros("fetched_at") - F.unix_micros("slot"), 1_000_000)
    return late.select(
        "response_id", "slot", "coin", "currency", "fetched_at", delay.alias("delay_seconds")
    )


def response_reject_summary(responses: DataFrame) -> DataFrame:
    """Rejected responses counted per UTC day of slot, pair and reason."""
    gated = payload.gate(responses.select("slot", "coin", "currency", "body"))
    return (
        gated.where(~F.col("accepted"))
        .groupBy(utc_date("slot").alias("day"), "coin", "currency", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def retry_recovery(responses: DataFrame) -> DataFrame:
    """Fetches whose first attempt failed: rows logged and whether a retry was accepted."""
    gated = payload.gate(responses.select("slot", "coin", "currency", "attempt", "body"))
    first = F.col("attempt") == 1
    ok = F.col("accepted")
    grouped = gated.groupBy("slot", "coin", "currency").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(first, F.lit(False))).alias("_has_first"),
        F.max(F.coalesce(first & ok, F.lit(False))).alias("_first_ok"),
        F.max(F.coalesce((F.col("attempt") > 1) & ok, F.lit(False))).alias("recovered"),
    )
    return grouped.where(F.col("_has_first") & ~F.col("_first_ok")).select(
        "slot", "coin", "currency", "attempts", "recovered"
    )
