"""Downsampling minute bars to hourly means.

The rollup groups by (UTC hour, coin, currency). Grouping by the hour as well
as the pair keeps parallelism independent of the number of pairs, and a hot
pair spreads over its hours. ``avg`` runs as a hash aggregate with a partial
(map-side) step, so one exchange carries only one buffer per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.exact import scaled_mean
from quotelake.functions.timekeys import hour_floor

HOURLY_COLUMNS = ["time", "coin", "avg_high_price", "avg_low_price", "avg_open_price", "currency"]
PRICE_TO_AVG = {"high": "avg_high_price", "low": "avg_low_price", "open": "avg_open_price"}


def hourly_rollup(bars: DataFrame, price_scale: int | None = None) -> DataFrame:
    """Unweighted mean of high, low and open per pair and UTC hour, in hourly column order.

    Nulls are skipped per column (a group with no value gives null), zero prices
    count, and missing minutes are not filled. Bars are taken as given: version
    choice is the caller's concern. With ``price_scale`` set, prices are rounded
    to that many decimals and summed exactly, so every engine gets the same bits.
    """
    mean = (lambda c: scaled_mean(c, price_scale)) if price_scale is not None else F.avg
    return (
        bars.groupBy(hour_floor("time").alias("time"), "coin", "currency")
        .agg(*[mean(F.col(p)).alias(a) for p, a in PRICE_TO_AVG.items()])
        .select(*HOURLY_COLUMNS)
    )


def group_first(bars: DataFrame) -> DataFrame:
    """Per coin: its least bar time and the least currency among rows at that time."""
    return bars.groupBy("coin").agg(
        F.min(F.struct("time", "currency")).alias("_f")
    ).select("coin", F.col("_f.time").alias("first_time"), F.col("_f.currency").alias("currency"))


def coin_only_rollup(folder_rows: DataFrame) -> DataFrame:
    """One hour folder grouped by coin alone, as the original hourly job did.

    Means of high, low and open per coin; ``time`` is the hour of the coin's
    first bar and ``currency`` its first currency, both chosen deterministically
    (least time, then least currency) where the original picked arbitrary rows.
    Mixed currencies of one coin are averaged together, exactly as there.
    """
    return (
        folder_rows.groupBy("coin")
        .agg(
            F.min(F.struct("time", "currency")).alias("_f"),
            F.avg("high").alias("avg_high_price"),
            F.avg("low").alias("avg_low_price"),
            F.avg("open").alias("avg_open_price"),
        )
        .select(
            hour_floor(F.col("_f.time")).alias("time"),
            "coin",
            "avg_high_price",
            "avg_low_price",
            "avg_open_price",
            F.col("_f.currency").alias("currency"),
        )
    )


def minute_counts(bars: DataFrame) -> DataFrame:
    """Per (UTC hour, pair): distinct bar minutes, all rows, and minutes missing of 60."""
    grouped = bars.groupBy(hour_floor("time").alias("hour"), "coin", "currency").agg(
        F.count_distinct("time").alias("n_bars"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.withColumn("n_missing", F.lit(60).cast("long") - F.col("n_bars"))
