"""Choosing one version of each bar key from an append-only lake.

A bar key is ``(coin, currency, time)``, text compared exactly. The version
of a key is its row with the greatest ``fetched_at``; ties go to the greater
``high``, then ``low``, then ``open``, a null counting lowest.

The choice is a ``max`` over a struct ordered by exactly those fields, which
Spark evaluates as a partial aggregation before the shuffle: copies of a key
collapse on the map side, so a key stored many times never lands whole in
one task (unlike a ``row_number`` window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["coin", "currency", "time"]
PRICES = ["high", "low", "open"]


def latest_version(
    lake: DataFrame,
    carry: tuple[str, ...] = ("slot",),
    key: list[str] | None = None,
    first: list[str] | None = None,
) -> DataFrame:
    """One row per bar key holding its last-written version.

    Returns ``key`` columns, the prices, ``fetched_at`` and the ``carry`` columns.
    Struct comparison orders a null field first, which is the "null counting
    lowest" rule; ``carry`` columns only break exact ties deterministically.
    ``first`` columns, when given, rank ahead of ``fetched_at`` (greatest wins).
    """
    key = key or KEY
    order = [*(first or []), "fetched_at", *PRICES, *carry]
    chosen = lake.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_v"))
    return chosen.select(*key, *[F.col(f"_v.{c}").alias(c) for c in order])


def first_arrival(lake: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per bar key holding its first-arriving version.

    Arrival follows ``fetched_at``; among copies fetched at the same instant the
    greater ``high``, then ``low``, then ``open`` wins (null lowest). This is the
    rule of loaders that keep a key's first version and ignore later ones.
    """
    key = key or KEY
    order = [F.col("_neg_fetched"), *[F.col(c) for c in PRICES]]
    prepared = lake.withColumn("_neg_fetched", -F.unix_micros("fetched_at"))
    chosen = prepared.groupBy(*key).agg(
        F.max(F.struct(*order, F.col("fetched_at"))).alias("_v")
    )
    return chosen.select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in PRICES], F.col("_v.fetched_at").alias("fetched_at")
    )


def key_versions(lake: DataFrame) -> DataFrame:
    """Bar keys stored more than once: copies, distinct price triples, fetch span."""
    grouped = lake.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*PRICES)).alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        "coin", "currency", "time", "n_rows", "n_versions", "first_fetched_at", "last_fetched_at"
    )
