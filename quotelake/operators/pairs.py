"""Validation of the configured pair list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNTIDY_TEXT = "untidy_text"
DUPLICATE_LISTING = "duplicate_listing"

#: Stand-in end of an open listing when comparing intervals (seconds since 1970).
_OPEN_END_SECONDS = 253_402_214_400


def tidy(text: Column) -> Column:
    """Text without surrounding white space, letters upper-cased."""
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def market_symbol(text: Column) -> Column:
    """The symbol that all spellings of a coin or currency share: upper case, no white space of any script around it."""
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))


def pair_list_check(pairs: DataFrame) -> DataFrame:
    """One row per listing and issue: ``untidy_text`` and ``duplicate_listing``.

    A listing is a duplicate when another listing of the same tidy coin and
    currency has an overlapping ``[added_at, removed_at)`` interval. Listings
    of a market are ordered by start: one overlaps an earlier listing when the
    latest end so far passes its start, and a later one when the next start
    comes before its own end - a sweep per market, never a pairing of rows.
    """
    end = F.coalesce(F.col("removed_at"), F.timestamp_seconds(F.lit(_OPEN_END_SECONDS)))
    df = pairs.withColumn("_tc", tidy(F.col("coin"))).withColumn("_tq", tidy(F.col("currency")))
    w = Window.partitionBy("_tc", "_tq").orderBy("added_at", "pair_id")
    before = F.max(F.when(F.col("_end") > F.col("added_at"), F.col("_end"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    swept = (
        df.withColumn("_end", end)
        .withColumn("_prev_end", before)
        # A listing that ends as it starts covers nothing, so it is nobody's neighbour.
        .withColumn(
            "_next_start",
            F.min(F.when(F.col("_end") > F.col("added_at"), F.col("added_at"))).over(
                w.rowsBetween(1, Window.unboundedFollowing)
            ),
        )
    )
    non_empty = F.col("_end") > F.col("added_at")
    dup = non_empty & (
        (F.col("_prev_end") > F.col("added_at")) | (F.col("_next_start") < F.col("_end"))
    )
    untidy = (F.col("coin") != F.col("_tc")) | (F.col("currency") != F.col("_tq"))
    issues = F.array_compact(
        F.array(
            F.when(untidy, F.lit(UNTIDY_TEXT)),
            F.when(F.coalesce(dup, F.lit(False)), F.lit(DUPLICATE_LISTING)),
        )
    )
    return swept.select("pair_id", "coin", "currency", F.explode(issues).alias("issue"))
