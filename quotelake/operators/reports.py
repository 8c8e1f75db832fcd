"""Dashboard tiles and health reports over the stored hourly table.

All inputs are hourly rows (``time, coin, avg_high_price, avg_low_price,
avg_open_price, currency``); reports read the pre-aggregated table rather
than the minute bars. The date filter is on the UTC date of ``time``; when the
table is stored partitioned by ``dt`` the same bounds also prune partitions
(see :func:`date_range_filter`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timekeys import date_start, utc_date

DateLike = _dt.date | str | None


def _as_date(value: DateLike) -> Column | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def date_range_filter(hourly: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows whose UTC date of ``time`` lies in ``[start, end]``; a missing end is unbounded.

    The predicate is also stated on ``time`` itself (``time >= start`` and
    ``time < end + 1 day``) so it reaches the Parquet scan as a pushed filter and
    row groups outside the range are skipped; if the input carries a ``dt``
    partition column, that is filtered too and whole partitions are pruned.
    """
    day = utc_date("time")
    cond = F.lit(True)
    s, e = _as_date(start), _as_date(end)
    partitioned = "dt" in hourly.columns
    if s is not None:
        cond = cond & (day >= s) & (F.col("time") >= date_start(s))
        if partitioned:
            cond = cond & (F.col("dt") >= s)
    if e is not None:
        cond = cond & (day <= e) & (F.col("time") < date_start(F.date_add(e, 1)))
        if partitioned:
            cond = cond & (F.col("dt") <= e)
    return hourly.where(cond)


def coin_record_count(hourly: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Tile 1: number of hourly rows per pair (repeats are records too)."""
    rows = date_range_filter(hourly, start, end)
    return rows.groupBy("coin", "currency").agg(F.count(F.lit(1)).alias("records"))


def pair_price_extremes(
    hourly: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    max_col: str = "avg_high_price",
    min_col: str = "avg_low_price",
) -> DataFrame:
    """Tile 2: greatest and least stored hourly average per pair."""
    rows = date_range_filter(hourly, start, end)
    return rows.groupBy("coin", "currency").agg(
        F.max(max_col).alias("max_price"), F.min(min_col).alias("min_price")
    )


def daily_max_price(
    hourly: DataFrame, start: DateLike = None, end: DateLike = None, price_col: str = "avg_high_price"
) -> DataFrame:
    """Tile 3: greatest stored hourly average per pair and UTC day."""
    rows = date_range_filter(hourly, start, end)
    return rows.groupBy(utc_date("time").alias("day"), "coin", "currency").agg(
        F.max(price_col).alias("max_price")
    )


def hourly_price_series(
    hourly: DataFrame, start: DateLike = None, end: DateLike = None, price_col: str = "avg_open_price"
) -> DataFrame:
    """Tile 4: one price per pair and hour (repeated appends averaged), ordered for plotting."""
    rows = date_range_filter(hourly, start, end)
    series = rows.groupBy("time", "coin", "currency").agg(F.avg(price_col).alias("price"))
    return series.orderBy("coin", "currency", "time")


def dashboard(hourly: DataFrame, start: DateLike = None, end: DateLike = None) -> dict[str, DataFrame]:
    """All four tiles under one date filter, keyed by tile name."""
    rows = date_range_filter(hourly, start, end)
    return {
        "coin_record_count": coin_record_count(rows),
        "pair_price_extremes": pair_price_extremes(rows),
        "daily_max_price": daily_max_price(rows),
        "hourly_price_series": hourly_price_series(rows),
    }


def dashboard_long(hourly: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The four tiles as one long frame: ``tile, day, time, coin, currency, metric, value``.

    This is what a dashboard refresh writes: one table the tiles read, filled in
    a single job whose date filter is shared by every tile.
    """
    tiles = dashboard(hourly, start, end)
    null_day, null_time = F.lit(None).cast("date"), F.lit(None).cast("timestamp")

    def shape(df: DataFrame, tile: str, metric: str, value: str, day: Column, time: Column) -> DataFrame:
        return df.select(
            F.lit(tile).alias("tile"),
            day.alias("day"),
            time.alias("time"),
            "coin",
            "currency",
            F.lit(metric).alias("metric"),
            F.col(value).cast("double").alias("value"),
        )

    ext = tiles["pair_price_extremes"]
    parts = [
        shape(tiles["coin_record_count"], "coin_record_count", "records", "records", null_day, null_time),
        shape(ext, "pair_price_extremes", "max_price", "max_price", null_day, null_time),
        shape(ext, "pair_price_extremes", "min_price", "min_price", null_day, null_time),
        shape(tiles["daily_max_price"], "daily_max_price", "max_price", "max_price", F.col("day"), null_time),
        shape(
            tiles["hourly_price_series"], "hourly_price_series", "price", "price", utc_date("time"), F.col("time")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_coverage(hourly: DataFrame) -> DataFrame:
    """Per UTC day and pair: distinct hours present and all rows, to spot failed runs."""
    return hourly.groupBy(utc_date("time").alias("day"), "coin", "currency").agg(
        F.count_distinct("time").alias("n_hours"), F.count(F.lit(1)).alias("n_rows")
    )


def hourly_dedup(hourly: DataFrame) -> DataFrame:
    """Distinct whole rows: retried appends collapse, differing versions stay."""
    return hourly.distinct()


def hourly_conflicts(hourly: DataFrame) -> DataFrame:
    """Hourly keys stored with at least two distinct price triples."""
    triple = F.struct("avg_high_price", "avg_low_price", "avg_open_price")
    grouped = hourly.groupBy("time", "coin", "currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(triple).alias("n_versions"),
        (F.max("avg_high_price") - F.min("avg_high_price")).alias("max_high_spread"),
    )
    return grouped.where(F.col("n_versions") >= 2)


def hourly_reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored hourly rows beside a fresh rollup, for the keys both hold.

    The stored side is reduced to one row per key first (count and means of
    its copies), so the join is one-to-one and both sides shuffle on the key.
    """
    key = ["time", "coin", "currency"]
    s = stored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.avg("avg_high_price").alias("stored_high"),
        F.avg("avg_low_price").alias("stored_low"),
        F.avg("avg_open_price").alias("stored_open"),
    )
    f = fresh.select(
        *key,
        F.col("avg_high_price").alias("new_high"),
        F.col("avg_low_price").alias("new_low"),
        F.col("avg_open_price").alias("new_open"),
    )
    return s.join(f, on=key, how="inner").select(
        *key, "stored_rows", "stored_high", "stored_low", "stored_open", "new_high", "new_low", "new_open"
    )
