"""Find phrases whose words stand together more often than chance has it, such as names and set expressions.

Phrases of two to four words are counted per language, then all counts are laid
out as one sorted stream, twice: by the words from first to last, and by the
words from last to first. In the first order a phrase comes right after the
phrases it begins with, in the second after those it ends with. One pass over
each stream therefore gives every phrase the counts of its parts and of its
extensions by a word, with no table to look them up in and only the phrases on
the way to the current one in memory.

A phrase is frequent only if its parts are. So words are counted first, then
pairs of frequent words, then three words in which both pairs are frequent, all
by short codes that several may share, and at last the phrases themselves that
consist of such parts. What may be
frequent is told to the executors by filters of fixed size. They let some other
phrases pass, which are counted and then left out, and never stop a frequent one.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.llm.common import read_table, stored

#: A phrase never goes past one of these; the full stop then stands for all of them.
BREAKS = b",;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(BREAKS, b"." * len(BREAKS))
LONGEST = 4
#: Bits of a filter of frequent words or pairs, 8 MB whatever the size of the corpus.
FILTER_BITS = 1 << 26
#: Codes that words and pairs are first counted by; a multiple of the bits of the filter.
CODES = 1 << 40
#: Words counted together, which bounds the memory of a task.
BLOCK_WORDS = 1_000_000
#: Parts in which the best phrases of one language are first sorted.
PARTS = 64


def split_words(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only), with a full stop wherever a phrase has to end."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(PIECES)
    return [*raw.replace(b".", b" . ").split(), b"."]


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode("utf-8", "surrogatepass"))
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    return mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


def passes(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(FILTER_BITS)
    return (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def filter_of(counts: DataFrame, least: int) -> np.ndarray:
    """Filter that lets the words or pairs pass whose code was counted ``least`` times."""
    place = F.col("code") % FILTER_BITS
    marked = counts.where(F.col("n") >= least).select(
        F.shiftright(place, 6).alias("cell"), F.expr(f"shiftleft(1L, cast(code % {FILTER_BITS} % 64 as int))").alias("bits")
    )
    # One row per used cell of the filter: a million at most.
    rows = marked.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


class Block:
    """Texts of one language as numbered words, with the places where phrases of frequent parts start."""

    def __init__(self, lang: str, texts: list[str | None]) -> None:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        numbers[b"."]
        at = array("q")
        for text in texts:
            at.extend(map(numbers.__getitem__, split_words(text)))
        self.lang, self.at, self.words = lang, np.frombuffer(at, np.int64), list(numbers)

    def counts(self, starts: np.ndarray, size: int, codes: np.ndarray) -> pa.RecordBatch:
        """Counts of the phrases of ``size`` words at ``starts``, told apart by their codes."""
        _, first, n = np.unique(codes, return_index=True, return_counts=True)
        spelled = pa.array(self.words, pa.binary()).cast(pa.string())
        parts = [spelled.take(pa.array(self.at[starts[first] + i])) for i in range(size)]
        phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, " ")
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang] * len(n), pa.string()), phrase, pa.array(n)], names=["lang", "phrase", "n"]
        )

    def frequent(self, words: np.ndarray, pairs: np.ndarray | None = None, triples: np.ndarray | None = None) -> list[np.ndarray]:
        """Places where one, two and three words start that may be frequent as far as the filters tell, each with its hashes."""
        hashes = word_hashes(self.lang, self.words)[self.at]
        good = passes(words, hashes) & (self.at != 0)
        out = [np.flatnonzero(good), hashes]
        for shorter, known in ((1, pairs), (2, triples)):
            # Both shorter phrases within the longer one have to be frequent.
            starts = np.flatnonzero(good[:-1] & good[1:])
            longer = np.zeros(len(good), np.uint64)
            longer[starts] = pair_hashes(out[-1][starts], hashes[starts + shorter])
            if known is not None:
                starts = starts[passes(known, longer[starts])]
            out += [starts, longer]
            if known is None:
                break
            good = np.zeros(len(good), bool)
            good[starts] = True
        return out

    def codes(self, *filters: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts by code of single words or, given filters of frequent phrases up to some length, of those longer by a word."""
        if filters:
            starts, hashes = self.frequent(*filters)[-2:]
            code, n = np.unique(hashes[starts] % np.uint64(CODES), return_counts=True)
        else:
            hashes = word_hashes(self.lang, self.words)
            code, n = hashes[1:] % np.uint64(CODES), np.bincount(self.at, minlength=len(self.words))[1:]
        yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n.astype(np.int64))], names=["code", "n"])

    def phrases(self, *filters: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts of phrases of one to four words whose parts up to three words may be frequent; of all words under a null phrase."""
        one, _, two, _, three, _ = self.frequent(*filters)
        yield self.counts(one, 1, self.at[one])
        total = [pa.array([self.lang], pa.string()), pa.array([None], pa.string()), pa.array([np.count_nonzero(self.at)], pa.int64())]
        yield pa.RecordBatch.from_arrays(total, names=["lang", "phrase", "n"])
        codes = self.at[two] * len(self.words) + self.at[two + 1]
        yield self.counts(two, 2, codes)
        pair = np.zeros(len(self.at), np.int64)
        pair[two] = np.unique(codes, return_inverse=True)[1]
        yield self.counts(three, 3, pair[three] * len(self.words) + self.at[three + 2])
        four = three[np.isin(three + 1, three, assume_unique=True)]
        yield self.counts(four, 4, pair[four] * (len(two) + 1) + pair[four + 2])


def counted(docs: DataFrame, kind: str, keys: str, *filters: np.ndarray) -> DataFrame:
    """Counts ``n`` over all texts by one of the methods of :class:`Block`, added up by ``keys``."""
    given = [docs.sparkSession.sparkContext.broadcast(f) for f in filters]

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang, sizes = defaultdict(list), defaultdict(int)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_lang[lang].append(text)
                # A word takes two bytes at least, its blank included.
                sizes[lang] += len(text or "") // 2 + 1
                if sizes[lang] >= BLOCK_WORDS:
                    yield from getattr(Block(lang, by_lang.pop(lang)), kind)(*(g.value for g in given))
                    del sizes[lang]
            for lang, texts in by_lang.items():
                yield from getattr(Block(lang, texts), kind)(*(g.value for g in given))

    named = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = named.mapInArrow(count_all, f"{keys}, n bigint")
    return counts.groupBy(counts.columns[:-1]).agg(F.sum("n").alias("n"))


def along(phrases: DataFrame, backwards: bool, parts: str, longer: str) -> DataFrame:
    """``phrases`` with the counts of the shorter phrases they begin with, and the greatest count of one that goes on by a word.

    ``parts`` and ``longer`` name these two columns. With ``backwards`` both are about the end of the phrases.
    """
    words = F.split("phrase", " ")
    keyed = phrases.withColumn("_words", F.reverse(words) if backwards else words)
    # Phrases that begin alike stay in one partition, which only streams through the task.
    placed = keyed.repartitionByRange("lang", F.col("_words")[0]).sortWithinPartitions("lang", "_words")
    schema = T.StructType([*phrases.schema, T.StructField(parts, T.ArrayType(T.LongType())), T.StructField(longer, T.LongType())])
    arrow = to_arrow_schema(schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The phrases that the current one begins with, shortest first.
        path: list[dict] = []
        for batch in batches:
            done: list[dict] = []
            for row in batch.to_pylist():
                while path and (path[-1]["lang"] != row["lang"] or path[-1]["_words"] != row["_words"][: len(path)]):
                    done.append(path.pop())
                if path:
                    path[-1][longer] = max(path[-1][longer], row["n"])
                path.append(row | {parts: [p["n"] for p in path], longer: 0})
            yield pa.RecordBatch.from_pylist(done, arrow)
        yield pa.RecordBatch.from_pylist(path, arrow)

    return placed.mapInArrow(walk, schema)


def lowest_score(n: int, before: list[int], after: list[int]) -> dict[str, int]:
    """Score of the cut at which the phrase holds together least, with the counts of the two parts."""
    cuts = enumerate(zip(before, reversed(after), strict=True))
    score, _, left, right = min((2_000_000 * n // (x + y), k, x, y) for k, (x, y) in cuts)
    return {"score": score, "l": left, "r": right}


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``least`` times, and the number of words of each language."""
    words = filter_of(counted(docs, "codes", "code bigint"), least)
    pairs = filter_of(counted(docs, "codes", "code bigint", words), least)
    triples = filter_of(counted(docs, "codes", "code bigint", words, pairs), least)
    counts = counted(docs, "phrases", "lang string, phrase string", words, pairs, triples)
    found = stored(counts.where((F.col("n") >= least) | F.col("phrase").isNull()))
    return found.where("phrase is not null"), found.where("phrase is null").select("lang", F.col("n").alias("total"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words counts if it occurs ``least`` times (``a``).
    Cut in two parts that occur ``l`` and ``r`` times its score is 2,000,000 a / (l + r),
    rounded down; the lowest one over all cuts counts. A phrase is left out if a
    longer one takes up ``covered`` percent of its occurrences. ``n`` is the number
    of words of the language.

    All texts and occurrences count, repeated rows again and overlapping phrases
    each. A missing language is called ``und``; null and empty texts add nothing.
    Ties go by number of occurrences and then by the phrase, so ranks are unique.
    """
    phrases, totals = frequent_phrases(docs.select("lang", "text"), least)
    both = along(stored(along(phrases, False, "before", "longer_after")), True, "after", "longer_before")

    @F.arrow_udf("struct<score: bigint, l: bigint, r: bigint>")
    def scored(n: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        kind = pa.struct([(name, pa.int64()) for name in ("score", "l", "r")])
        return pa.array([lowest_score(*row) for row in zip(*(c.to_pylist() for c in (n, before, after)), strict=True)], kind)

    # A phrase inside one that is longer by several words is also inside one longer by one, which is as frequent.
    covering = F.greatest("longer_after", "longer_before").cast("decimal(38)") * 100
    free = both.where((F.size("before") > 0) & (covering < F.col("n").cast("decimal(38)") * covered))
    rated = free.withColumn("_s", scored.asNondeterministic()("n", "before", "after")).select(
        "lang", "phrase", F.col("n").alias("a"), "_s.l", "_s.r", "_s.score"
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    some = rated.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations(read_table(spark, folder, "documents"))
