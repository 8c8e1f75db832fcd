"""Fingerprint documents so that texts with much in common differ in few bits, and find the near ones.

Each pair of neighbouring words is a term with a hash of 64 bits. It votes on
every bit, for or against it, with a weight; the majority makes the fingerprint
(SimHash). The share of differing bits tells the angle between the weighted
terms of two texts.

To find all fingerprints within a radius of r bits, they are cut into r + 2
blocks. Two of them agree in two blocks at least, so one table for each choice
of two blocks, keyed by their bits, brings every near pair together. Spark joins
the tables; the distance of the whole fingerprints decides.

Everything here is made of DataFrame functions and runs without Python workers.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import stored

BITS = 64
#: Bits in which near fingerprints may differ.
RADIUS = 3
#: A long pair of words says more than a short one, up to this many characters.
HEAVIEST = 20


def signed(mask: int) -> int:
    """``mask`` of 64 bits as the number that Spark holds for it."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint``, the latter a signed number.

    Words are parted by ASCII white space and compared in lower case. Equal texts
    have equal fingerprints, repeated rows stay repeated, and ids may be null. A
    null or empty text, or one of white space only, has fingerprint 0.
    """
    words = F.split(F.lower(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))), r"[ \t-\r]+")
    split = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", words.alias("_words"))
    # The last word forms a pair with nothing, so a single word is a term too.
    pairs = split.select("_row", "doc_id", F.inline(F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.size("_words")).alias("b"))))
    terms = pairs.toDF("_row", "doc_id", "a", "b").select(
        "_row",
        "doc_id",
        F.xxhash64("a", "b").alias("h"),
        F.least(F.octet_length("a") + F.coalesce(F.octet_length("b"), F.lit(0)), F.lit(HEAVIEST)).cast("bigint").alias("w"),
    )
    # One sum holds the votes for two bits, 32 places apart.
    half = BITS // 2
    two = F.lit(1 | 1 << half)
    votes = terms.groupBy("_row", "doc_id").agg(
        F.sum("w").alias("_all"), *(F.sum(F.shiftrightunsigned("h", i).bitwiseAND(two) * F.col("w")).alias(f"_{i}") for i in range(half))
    )

    def bit(place: int) -> Column:
        both = F.col(f"_{place % half}")
        won = both.bitwiseAND(F.lit((1 << half) - 1)) if place < half else F.shiftrightunsigned(both, half)
        return F.when(2 * won > F.col("_all"), F.lit(signed(1 << place))).otherwise(F.lit(0))

    return votes.select("doc_id", reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def distance(a: str, b: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def likeness(a: str, b: str) -> Column:
    """Likeness of two texts from 0 to 1 by their fingerprints: the cosine of the angle that the differing bits tell."""
    return F.greatest(F.cos(distance(a, b) * F.lit(math.pi / BITS)), F.lit(0.0))


def block_tables(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``rows`` once for each table, with the ``_table`` and the ``_key``: two blocks of ``fingerprint``, all other bits zero."""
    if not 0 <= radius <= 14:
        raise ValueError("the radius must be from 0 to 14 bits")
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:], strict=False)]
    keys = [F.col("fingerprint").bitwiseAND(F.lit(signed(a | b))) for a, b in combinations(blocks, 2)]
    return rows.select("*", F.posexplode(F.array(*keys)).alias("_table", "_key"))


def near(queries: DataFrame, found: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``fingerprint, near, distance`` of distinct fingerprints of both inputs that differ in ``radius`` bits or fewer."""
    a = block_tables(queries.select("fingerprint").distinct(), radius)
    b = block_tables(found.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "near")
    met = a.join(b, ["_table", "_key"]).where(distance("fingerprint", "near") <= radius)
    return met.select("fingerprint", "near", distance("fingerprint", "near").alias("distance")).distinct()


def with_near(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``prints`` with a column ``has_near``: whether another row's fingerprint lies within ``radius`` bits.

    Equal fingerprints are merged before the search, and a fingerprint leaves a
    table with the first near one it meets, so large groups of copies make no pairs.
    """
    once = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("_n")))
    tables = block_tables(once.select("fingerprint"), radius)
    others = tables.select(F.col("_table").alias("_t"), F.col("_key").alias("_k"), F.col("fingerprint").alias("_f"))
    meets = (F.col("_table") == F.col("_t")) & (F.col("_key") == F.col("_k")) & (F.col("fingerprint") != F.col("_f"))
    hits = tables.join(others, meets & (distance("fingerprint", "_f") <= radius), "left_semi").select("fingerprint").distinct()
    marked = once.join(hits.withColumn("_hit", F.lit(True)), "fingerprint", "left").select(
        F.col("fingerprint").alias("_f"), (F.col("_hit").isNotNull() | (F.col("_n") > 1)).alias("has_near")
    )
    return prints.join(marked, F.col("fingerprint") == F.col("_f")).drop("_f")
