"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints within three bits are found by meeting in the middle. The 64
bits are split into three blocks; leaving out a block that holds a differing
bit leaves at most two differing bits, so flipping at most one bit of each side
makes the rest equal. Every distinct fingerprint therefore emits, for each
block left out, its remaining bits and all their one-bit variants (131 keys).
A shuffle on these keys brings candidates together, where the distance of the
whole fingerprints is checked. Equal fingerprints are merged beforehand, so a
large group of copies emits the keys of one document.

Linked fingerprints form groups; groups are found by passing the smallest
fingerprint along the links, with all links and labels kept in Spark tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read_table, stored

#: First bit and length of the blocks of which one is left out in turn.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Shingles hashed at a time, which bounds the memory a very long text takes.
CHUNK = 1 << 16
#: Members up to which the fingerprints under one key are compared with each other.
FEW = 32


def simhash(text: str | None, words: int = 3) -> int:
    """Fingerprint of the word shingles of ``text``; 0 for a text without words.

    Words are parted by ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = tokens[at : at + CHUNK + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False) if n > 1 or len(tokens) == words else [tokens]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with a column ``_fingerprint``, 64 bits as a signed number."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, words) for t in texts.to_pylist()], pa.int64())

    return docs.withColumn("_fingerprint", fingerprint("text"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def ball_keys(fingerprints: DataFrame) -> DataFrame:
    """Rows ``key, fp``: what is left of each fingerprint without a block, as it is and with one bit flipped."""
    parts = []
    for number, (first, length) in enumerate(BLOCKS):
        left_out = ((1 << length) - 1) << first
        # The block's own bits name it, so keys of different blocks stay apart.
        rest = F.col("fp").bitwiseAND(F.lit(_signed(~left_out & (2**64 - 1)))).bitwiseXOR(
            F.lit(_signed(number << first))
        )
        flips = [0] + [1 << b for b in range(64) if not left_out >> b & 1]
        parts.append(F.array(*(rest.bitwiseXOR(F.lit(_signed(f))) for f in flips)))
    return fingerprints.select("fp", F.explode(F.concat(*parts)).alias("key")).select("key", "fp")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(group: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links within ``bits`` that connect what all such links of ``group`` connect, one per member at most."""
    links, rest = [], group
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = _distance(rest, queue[-1]) <= bits
            member = queue.pop()
            links.extend((int(member), int(x)) for x in rest[near])
            queue.extend(rest[near])
            rest = rest[~near]
    return links


def near_links(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that differ in ``bits`` bits or fewer.

    ``bits`` is 3 at most, the distance that the keys find without fail. Of the
    links among more than ``FEW`` fingerprints sharing a key, enough are kept to
    connect them.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the keys find distances from 0 to 3")

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held_fp = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            # Groups of a few members are compared all at once, at each distance in the sorted rows.
            few, found = np.repeat(sizes <= FEW, sizes), []
            for apart in range(1, FEW):
                at = np.flatnonzero((key[apart:] == key[:-apart]) & few[apart:])
                if not len(at):
                    break
                at = at[_distance(fp[at], fp[at + apart]) <= bits]
                found.append(np.stack([fp[at], fp[at + apart]], 1))
            for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
                found.append(np.array(spanning_links(fp[start : start + size], bits), np.int64).reshape(-1, 2))
            pairs = np.unique(np.sort(np.vstack([np.empty((0, 2), np.int64), *found]), 1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.r_[held_key, batch.column(0).to_numpy()]
            fp = np.r_[held_fp, batch.column(1).to_numpy()]
            # The last key may go on in the next batch.
            end = np.searchsorted(key, key[-1])
            held_key, held_fp = key[end:], fp[end:]
            if end:
                yield links(key[:end], fp[:end])
        if len(held_key):
            yield links(held_key, held_fp)

    keys = ball_keys(fingerprints).repartition("key").sortWithinPartitions("key")
    return keys.mapInArrow(collide, "a bigint, b bigint").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the root is the least node of its component.

    Each round gives a node the least root among its neighbours, then follows
    the root's own root, so long chains shorten fast. Links and roots are
    stored between rounds; only the number of changes comes to the driver.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_n")).select(
        "node", F.least("node", "_n").alias("root")
    ))
    while True:
        around = (
            both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("_node")).agg(F.min("root").alias("_near"))
        )
        nearer = roots.join(around, F.col("node") == F.col("_node")).select(
            "node", F.col("root").alias("_old"), F.least("root", "_near").alias("_root")
        )
        ends = roots.select(F.col("node").alias("_at"), F.col("root").alias("_end"))
        step = stored(
            nearer.join(ends, F.col("_root") == F.col("_at"), "left").select(
                "node", F.least("_root", "_end").alias("root"), "_old"
            )
        )
        if step.where("root <> _old").isEmpty():
            return step.select("node", "root")
        roots = step.select("node", "root")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``bits`` bits apart. Null and empty texts have
    fingerprint zero and are linked like any others. Rows with a null id take
    part in linking but never give a component its id, which is null if no
    member has one. Repeated rows stay repeated.
    """
    signed = stored(with_fingerprint(docs.select("doc_id", "text"), words).select("doc_id", "_fingerprint"))
    members = stored(signed.groupBy(F.col("_fingerprint").alias("fp")).agg(F.min("doc_id").alias("_least")))
    roots = connected(near_links(members.select("fp"), bits))
    placed = members.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "_least", F.coalesce("root", "fp").alias("_root")
    )
    least = placed.groupBy(F.col("_root").alias("_r")).agg(F.min("_least").alias("component_id"))
    groups = placed.join(least, F.col("_root") == F.col("_r")).select("fp", "component_id")
    return signed.join(groups, F.col("_fingerprint") == F.col("fp"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("_fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Texts alone decide which rows belong together: rows that share an id but not
    their text both stay, and of copies without an id one stays.
    """
    # Stored, so that the numbers of the rows stay the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    found = near_duplicates(rows.select(place.alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id._row").alias("_kept"))
    return rows.join(kept, F.col("_row") == F.col("_kept"), "left_semi").drop("_row")
