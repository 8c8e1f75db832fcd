"""Price candles, price changes and alerts on stale prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.timekeys import MICROS_PER_MINUTE, hour_floor
from quotelake.operators import checks, versions

_PAIR = ["coin", "currency"]


def _hour() -> F.Column:
    return F.expr("INTERVAL 1 HOUR")


def price_candles(lake: DataFrame, minutes: int = 60) -> DataFrame:
    """Opening, highest and lowest price per pair and candle of ``minutes``, a divisor of a day.

    Bars that fail a price check are left out and each bar counts once, in its
    last-written version. Candles without a bar are not filled.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("a candle's length must divide a day of 1440 minutes")
    bars = versions.latest_version(lake.where(checks.price_fault().isNull()), carry=())
    seconds = F.unix_seconds("time")
    start = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(minutes * 60)))
    candles = bars.withColumn("_start", start).groupBy("_start", *_PAIR).agg(
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    return candles.withColumnRenamed("_start", "time")


def price_changes(hourly: DataFrame, hours: int = 24, price_col: str = "avg_open_price") -> DataFrame:
    """Each stored hour's price beside that of exactly ``hours`` earlier, with the change in percent.

    Rows that repeat a key are averaged. The earlier price is null if that hour
    is not stored; no other hour stands in for it.
    """
    prices = hourly.groupBy("time", *_PAIR).agg(F.avg(price_col).alias("price"))
    # Counted in microseconds, as a day is not always 24 hours in the session's time zone.
    later = F.timestamp_micros(F.unix_micros("time") + F.lit(hours * 60 * MICROS_PER_MINUTE))
    earlier = prices.select(later.alias("time"), *_PAIR, F.col("price").alias("earlier_price"))
    change = F.try_divide(100 * (F.col("price") - F.col("earlier_price")), F.col("earlier_price"))
    return prices.join(earlier, ["time", *_PAIR], "left").select(
        "time", *_PAIR, "price", "earlier_price", change.alias("change_pct")
    )


def return_correlation(hourly: DataFrame) -> DataFrame:
    """Correlation of the hourly price changes of every two coins quoted in one currency.

    A change needs a finite price above zero at an hour and exactly one hour
    earlier. Two coins have a row if they share two hours or more with a change;
    the correlation is null if either coin's changes are all equal. The pairings of
    each hour are counted where they arise, so only one row per pair and task is shuffled.
    """
    def sound(price: str) -> F.Column:
        return (F.col(price) > 0) & (F.col(price) < float("inf"))

    changes = price_changes(hourly, hours=1).where(sound("price") & sound("earlier_price")).select(
        "time", "currency", "coin", (F.try_divide("price", "earlier_price") - 1).alias("change")
    )
    a, b = (changes.withColumnsRenamed({"coin": f"coin_{x}", "change": f"_{x}"}) for x in "ab")
    pairs = a.join(b, ["time", "currency"]).where("coin_a < coin_b").groupBy("currency", "coin_a", "coin_b").agg(
        F.count(F.lit(1)).alias("hours"),
        # Spark's own corr fails on equal changes, whose deviation is zero.
        F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b")).alias("_corr"),
        ((F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))).alias("_varied"),
    )
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_corr")))
    return pairs.where("hours >= 2").select(
        "currency", "coin_a", "coin_b", "hours", F.when(F.col("_varied"), within).alias("correlation")
    )


def _ceil_hour(ts: F.Column) -> F.Column:
    return F.when(hour_floor(ts) < ts, hour_floor(ts) + _hour()).otherwise(hour_floor(ts))


def stale_pairs(
    pairs: DataFrame, lake: DataFrame, instants: list[_dt.datetime] | None = None, minutes: int = 1
) -> DataFrame:
    """Pairs listed at an instant whose latest bar known by then is more than ``minutes`` old.

    ``instants`` is a short list; by default every full hour of the lake's span
    is looked at. Bars are first reduced to the latest one per pair and instant
    at which they became known, so what is then ordered per pair grows with the
    number of instants and not with the bars.
    """
    if instants is None:
        span = lake.agg((hour_floor(F.min("time")) + _hour()).alias("_lo"), hour_floor(F.max("time")).alias("_hi"))
        within = pairs.crossJoin(F.broadcast(span))  # one row
        first = F.greatest(_ceil_hour(F.col("added_at")), "_lo")
        before_removal = F.col("removed_at") - F.expr("INTERVAL 1 MICROSECOND")
        last = F.least("_hi", before_removal)  # a null is passed over
        listed = within.select(*_PAIR, first.alias("_first"), last.alias("_last")).where("_first <= _last").select(
            *_PAIR, F.explode(F.sequence("_first", "_last", _hour())).alias("as_of")
        )
        known_at = _ceil_hour(F.col("fetched_at"))
    else:
        moments = F.array(*(F.lit(i).cast("timestamp") for i in instants))
        in_force = F.filter(
            moments,
            lambda a: (F.col("added_at") <= a) & (F.col("removed_at").isNull() | (F.col("removed_at") > a)),
        )
        listed = pairs.select(*_PAIR, F.explode(in_force).alias("as_of"))
        known_at = F.array_min(F.filter(moments, lambda a: a >= F.col("fetched_at")))
    known = lake.groupBy(*_PAIR, known_at.alias("as_of")).agg(F.max("time").alias("_time")).where("as_of is not null")
    both = listed.distinct().withColumn("_listed", F.lit(True)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(*_PAIR).orderBy("as_of").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    age = F.unix_micros("as_of") - F.unix_micros("last_time")
    return (
        both.withColumn("last_time", F.max("_time").over(so_far))
        .where(F.col("_listed") & (F.col("last_time").isNull() | (age > minutes * MICROS_PER_MINUTE)))
        .select("as_of", *_PAIR, "last_time", F.floor(age / MICROS_PER_MINUTE).alias("minutes_old"))
    )
