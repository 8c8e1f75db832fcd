"""Minutes at which a listed pair has no bar, and their grouping into runs.

Minutes are compared hour by hour: one row per pair and hour has a bit for each
of its minutes. The hours of the listings are joined with those of the lake, and
the bits that only a listing has are the missing minutes. So no step holds all
listed minutes, only the missing ones are ever spelled out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.timekeys import MICROS_PER_HOUR, MICROS_PER_MINUTE, date_start, hour_floor, minute_floor, utc_date
from quotelake.operators.spread import spread
from quotelake.sources.workspace import ensure_checkpoint_dir


def _minutes(n: int):
    return F.expr(f"INTERVAL {n} MINUTE")


def _ceil_minute(ts):
    floored = minute_floor(ts)
    return F.when(floored < ts, floored + _minutes(1)).otherwise(floored)


def _bounds(lake: DataFrame, start, end) -> DataFrame:
    """One-row frame ``_lo, _hi`` of the minute range, defaulting to the lake's span."""
    agg = lake.agg(F.min("time").alias("_lmin"), F.max("time").alias("_lmax"))
    lo = F.lit(start).cast("timestamp") if start is not None else F.col("_lmin")
    hi = F.lit(end).cast("timestamp") if end is not None else F.col("_lmax")
    return agg.select(_ceil_minute(lo).alias("_lo"), minute_floor(hi).alias("_hi"))


def _hour(ts: Column | str) -> Column:
    # Hours since 1970; the start of an hour divides without a rest.
    return (F.unix_micros(hour_floor(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")


def _minute_of_hour(ts: Column | str) -> Column:
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")


def _bit(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), n)


def listed_hours(
    pairs: DataFrame, lake: DataFrame, start: _dt.datetime | None = None, end: _dt.datetime | None = None
) -> DataFrame:
    """Per coin, currency and hour: ``_listed``, the minutes at which some listing of that text is in force, as bits."""
    bounds = _bounds(lake, start, end)
    listings = pairs.select("coin", "currency", "added_at", "removed_at").crossJoin(F.broadcast(bounds))
    first = F.greatest(_ceil_minute(F.col("added_at")), F.col("_lo"))
    before_removal = minute_floor(F.col("removed_at") - F.expr("INTERVAL 1 MICROSECOND"))
    last = F.least(F.coalesce(before_removal, F.col("_hi")), F.col("_hi"))
    spans = listings.select("coin", "currency", first.alias("_first"), last.alias("_last")).where(
        F.col("_first") <= F.col("_last")
    )
    days = spread(
        spans.withColumn("_day", F.explode(F.sequence(utc_date("_first"), utc_date("_last")))), "coin", "currency", "_day"
    )
    day_start = date_start("_day")
    lo = F.greatest(F.col("_first"), day_start)
    hi = F.least(F.col("_last"), day_start + _minutes(1439))
    hours = days.select("coin", "currency", "_day", lo.alias("_lo"), hi.alias("_hi"), F.explode(F.sequence(_hour(lo), _hour(hi))).alias("_hour"))
    from_minute = F.when(F.col("_hour") == _hour("_lo"), _minute_of_hour("_lo")).otherwise(0)
    to_minute = F.when(F.col("_hour") == _hour("_hi"), _minute_of_hour("_hi")).otherwise(59)
    # With the day among the keys, the rows are grouped where they are.
    listed = hours.groupBy("coin", "currency", "_day", "_hour").agg(F.bit_or(_bit(to_minute + 1) - _bit(from_minute)).alias("_listed"))
    return listed.drop("_day")


def missing_minutes(
    lake: DataFrame, pairs: DataFrame, start: _dt.datetime | None = None, end: _dt.datetime | None = None
) -> DataFrame:
    """(coin, currency, minute) listed in ``[start, end]`` with no lake bar at that time.

    The range defaults to the lake's least and greatest bar time. A bar with
    null prices still fills its minute.
    """
    present = (
        lake.where(F.col("time") == minute_floor("time"))
        .groupBy("coin", "currency", _hour("time").alias("_hour"))
        .agg(F.bit_or(_bit(_minute_of_hour("time"))).alias("_present"))
    )
    hours = listed_hours(pairs, lake, start, end).join(present, ["coin", "currency", "_hour"], "left")
    bits = F.col("_listed").bitwiseAND(F.bitwise_not(F.coalesce("_present", F.lit(0).cast("long"))))
    minutes = hours.where(bits != 0).select("coin", "currency", "_hour", bits.alias("_bits"), F.explode(F.sequence(F.lit(0), F.lit(59))).alias("_minute"))
    minute = F.timestamp_micros(F.col("_hour") * F.lit(MICROS_PER_HOUR) + F.col("_minute").cast("long") * F.lit(MICROS_PER_MINUTE))
    return minutes.where(F.col("_bits").bitwiseAND(_bit(F.col("_minute"))) != 0).select("coin", "currency", minute.alias("minute"))


def gap_runs(missing: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing minutes per pair: start, end, length.

    The missing minutes are checkpointed once. Run starts (no missing minute
    just before) and run ends (none just after) are found with anti-joins on
    the shifted key, which stay distributed. Only
    these boundaries - far fewer rows than the minutes - are then numbered per
    pair to match the k-th start with the k-th end.
    """
    key = ["coin", "currency"]
    # The minutes are used four times below; a reliable checkpoint in the shared
    # folder computes them once and cuts the lineage.
    ensure_checkpoint_dir(missing.sparkSession)
    m = missing.select(*key, "minute").checkpoint(eager=True)
    prev = m.select(*key, (F.col("minute") + _minutes(1)).alias("minute"))
    nxt = m.select(*key, (F.col("minute") - _minutes(1)).alias("minute"))
    starts = m.join(prev, on=[*key, "minute"], how="left_anti")
    ends = m.join(nxt, on=[*key, "minute"], how="left_anti")
    order = Window.partitionBy(*key).orderBy("minute")
    s = starts.withColumn("_k", F.row_number().over(order)).withColumnRenamed("minute", "gap_start")
    e = ends.withColumn("_k", F.row_number().over(order)).withColumnRenamed("minute", "gap_end")
    runs = s.join(e, on=[*key, "_k"], how="inner")
    length = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(MICROS_PER_MINUTE) + 1
    return runs.select(*key, "gap_start", "gap_end", length.cast("long").alias("n_minutes"))
