"""Score how usual the wording of documents is, with a stupid-backoff language model of the corpus itself.

Pairs of neighbouring words are taken from the texts, once per document with their
number, and dealt to buckets by hash. A bucket has all documents of its pairs, so it
counts and rates them at once; none holds the whole. A pair that other documents have as well
scores its share among the pairs with the same first word; any other backs off to
a fixed part of the share of its second word. The score of a document is the mean
logarithm over its pairs.

The model knows pairs and single words. Longer phrases hardly ever occur in two
documents that are no copies of each other, and would multiply the rows to join.

Most of the work is moving pairs. They move once, as arrays with a few bytes for each
pair. The frequent words have short numbers, two of which fit into four bytes; their
own counts are a small table of fixed size that every task gets. A bucket holds at
least one pair whole, which is one element for each document that has it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import Cache, read_table, stored

#: Stands before the first word and after the last one.
EDGE = b""
BACKOFF = 0.4
#: Frequent words that get a number, from 1. All other words have a hash below zero.
NUMBERED = 65_535
#: Pairs of short texts that are counted together.
BLOCK_PAIRS = 1_000_000
#: Pairs that one bucket holds on average, and the least number of buckets.
BUCKET_PAIRS = 1_000_000
LEAST_BUCKETS = 48


def word_hash(word: bytes) -> int:
    return -(xxhash.xxh3_64_intdigest(word) >> 1) - 1


def split_words(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, with A-Z in lower case, and the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), EDGE]


def word_counts(docs: DataFrame) -> DataFrame:
    """``hash, seen``: how often each word, or the end of a text, occurs. Each begins as many pairs as it ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(words: Counter) -> pa.RecordBatch:
            columns = [pa.array(map(word_hash, words), pa.int64()), pa.array(words.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["hash", "n"])

        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(split_words(text))
                if len(words) > 300_000:
                    yield rows(words)
                    words = Counter()
        yield rows(words)

    return docs.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("seen"))


def pair_blocks(docs: DataFrame, numbers: dict[int, int], buckets: int) -> DataFrame:
    """The word pairs of each row with their number, as arrays: one row per block of texts and bucket.

    ``row`` and ``n`` tell whose pair it is and how often it stands there. A word
    is its number or else its hash. Pairs with a hash come first, in ``first`` and
    ``second``; two numbers share an element of ``short``. Each block lists its
    ``ids`` once, counted from ``start``.

    A pair of two numbers lies in a bucket of its own hash, any other pair in the
    bucket of each word without a number. So such a word has all its pairs together.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def key(word: bytes) -> int:
            hashed = word_hash(word)
            return numbers.get(hashed, hashed)

        keys = Cache(key, 200_000)

        def rows(start: int, ids: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
            owner = np.repeat(np.arange(len(texts)), [len(t) - 1 for t in texts])
            first = np.concatenate([t[:-1] for t in texts])
            second = np.concatenate([t[1:] for t in texts])
            order = np.lexsort((second, first, owner))
            first, second, owner = first[order], second[order], owner[order]
            new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (owner[1:] != owner[:-1])]
            at = np.flatnonzero(new)
            first, second, owner, n = first[at], second[at], owner[at], np.diff(np.r_[at, len(new)])

            short, code = (first > 0) & (second > 0), first << 16 | second
            bucket = np.where(short, code * 2_654_435_761 >> 16, np.where(second < 0, second, first)) % buckets
            twice = np.flatnonzero((first < 0) & (second < 0) & (first % buckets != bucket))
            entry = np.r_[np.arange(len(at)), twice]
            place = np.r_[bucket, first[twice] % buckets] * 2 + short[entry]
            order = np.argsort(place, kind="stable")
            entry, ends = entry[order], np.searchsorted(place[order], np.arange(2 * buckets + 1))
            hashed, numbered = entry[~short[entry]], entry[short[entry]]
            sizes = np.diff(ends)

            def lists(values: np.ndarray, lengths: np.ndarray, kind: type) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(values.astype(kind)))

            # The ids of a block lie in one of its buckets, another one for each block.
            listed = np.where(np.arange(buckets + 1) > start % buckets, len(ids), 0)
            columns = {
                "bucket": pa.array(np.arange(buckets), pa.int32()),
                "start": pa.array(np.full(buckets, start)),
                "ids": pa.ListArray.from_arrays(pa.array(listed, pa.int32()), ids),
                "first": lists(first[hashed], sizes[::2], np.int64),
                "second": lists(second[hashed], sizes[::2], np.int64),
                "short": lists(code[numbered], sizes[1::2], np.int32),
                "row": lists(owner[entry], sizes[::2] + sizes[1::2], np.int32),
                "n": lists(n[entry], sizes[::2] + sizes[1::2], np.int32),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            at, texts, size = 0, [], 0
            for text in batch.column(2).to_pylist():
                words = [EDGE, *split_words(text)]
                texts.append(np.fromiter(map(keys.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size > BLOCK_PAIRS:
                    yield rows(batch.column(0)[at].as_py(), batch.column(1)[at : at + len(texts)], texts)
                    at, texts, size = at + len(texts), [], 0
            if texts:
                yield rows(batch.column(0)[at].as_py(), batch.column(1)[at:], texts)

    return docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("bigint"), "text").mapInArrow(
        explode,
        "bucket int, start bigint, ids array<bigint>, first array<bigint>, second array<bigint>, "
        "short array<int>, row array<int>, n array<int>",
    )


def rate_pairs(blocks: DataFrame, seen: np.ndarray, total: int, buckets: int) -> DataFrame:
    """``row, doc_id, n, known, value``: sums over the pairs that a row has in a bucket, and once its ``doc_id``.

    ``seen`` holds the counts of the numbered words, ``total`` that of all words.
    """

    def rate(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        def column(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = table[name].combine_chunks()
            return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)

        starts = table["start"].to_numpy()
        (row, sizes), (n, _), (short, _) = column("row"), column("n"), column("short")
        (hashed_first, hashed), (hashed_second, _) = column("first"), column("second")
        row = row + np.repeat(starts, sizes)
        is_hashed = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(hashed, sizes)
        code = short.astype(np.int64) & 0xFFFF_FFFF
        first, second = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
        first[is_hashed], second[is_hashed] = hashed_first, hashed_second
        first[~is_hashed], second[~is_hashed] = code >> 16, code & 0xFFFF

        order = np.lexsort((second, first))
        a, b = first[order], second[order]
        at = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
        others = np.empty(len(row), np.int64)
        others[order] = np.repeat(np.add.reduceat(n[order], at, dtype=np.int64) if len(at) else at, np.diff(np.r_[at, len(a)]))
        others -= n
        # A known pair is measured against its first word, any other against its second.
        known = others > 0
        word = np.where(known, first, second)
        # A pair of two words without a number counts in the bucket of the one it is measured against.
        mine = (word > 0) | (word % buckets == key[0].as_py())
        # All pairs that end in a word of this bucket are here, so they tell how often it occurs.
        words, ending = np.unique(second[second < 0], return_inverse=True)
        ended = np.bincount(ending, n[second < 0], len(words))
        row, n, others, known, word = row[mine], n[mine], others[mine], known[mine], word[mine]
        count = np.empty(len(word))
        count[word > 0] = seen[word[word > 0]]
        count[word < 0] = ended[np.searchsorted(words, word[word < 0])]
        value = n * np.log(np.where(known, others / count, BACKOFF * count / total))

        docs, of = np.unique(row, return_inverse=True)
        ids, listed = table["ids"].combine_chunks(), column("ids")[1]
        named = np.repeat(starts, listed) + np.arange(listed.sum()) - np.repeat(np.cumsum(listed) - listed, listed)
        none = np.zeros(len(named))
        sums = [np.r_[np.bincount(of, w, len(docs)), none] for w in (n, n * known, value)]
        return pa.table(
            {
                "row": np.r_[docs, named],
                "doc_id": pa.concat_arrays([pa.nulls(len(docs), pa.int64()), ids.flatten()]),
                "n": sums[0].astype(np.int64),
                "known": sums[1].astype(np.int64),
                "value": sums[2],
            }
        )

    return blocks.groupBy("bucket").applyInArrow(rate, "row bigint, doc_id bigint, n bigint, known bigint, value double")


def score_fluency(docs: DataFrame, numbered: int = NUMBERED) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_pairs, known_share, score``.

    ``known_share`` is the share of its word pairs that other documents have too.
    A document cannot vouch for itself: its own pairs are taken off the counts of
    pairs. Repeated rows count as documents that know each other's wording. The
    start and the end of a text count as words, so a null or empty text has one
    pair. An empty table gives no rows, and ids may be null.

    ``numbered`` says how many frequent words get a number, 65,535 at most. It
    changes the time taken, not the result.
    """
    words = stored(word_counts(docs))
    total = words.agg(F.sum("seen")).first()[0] or 1
    top = words.orderBy(F.desc("seen"), "hash").limit(min(numbered, NUMBERED)).collect()
    numbers = {row["hash"]: i for i, row in enumerate(top, 1)}
    seen = np.array([0, *(row["seen"] for row in top)])
    buckets = max(LEAST_BUCKETS, total // BUCKET_PAIRS)
    return (
        rate_pairs(pair_blocks(docs, numbers, buckets), seen, total, buckets)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n").alias("n_pairs"),
            (F.sum("known") / F.sum("n")).alias("known_share"),
            (F.sum("value") / F.sum("n")).alias("score"),
        )
        .drop("row")
    )


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document."""
    return score_fluency(read_table(spark, folder, "documents"))
