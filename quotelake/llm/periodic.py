"""Find stretches of text that repeat with a period, such as a looping phrase, and collapse them.

A run is a stretch of words with a smallest period p that is at least four
periods long and can't be extended. The words of a run that lie one period
apart form a maximal pair: two equal substrings, a distance of p apart, that
differ in the word before and in the word after. All maximal pairs are read off
the tree of LCP intervals of the sorted suffixes, built bottom-up: suffixes
joined at an interval of length m share exactly m words, so they differ in the
word after, and the word to their left tells whether they differ before. Pairs
whose distance is at most a third of m are the runs; nothing needs extending.

Most texts have no such pair. Texts in which no five words come back often and
closely enough are left out before any suffix is sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that two places of a run have in common at least, whatever its period.
SHARED = LEAST_WORDS - 1
#: Words of short texts that are worked on together.
BLOCK_WORDS = 400_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

Run = tuple[int, int, int]


def may_repeat(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers of the texts that can hold a run; ``text`` gives the text of each word.

    In a run, each five words but the last period's come back within a period,
    and they stand next to each other over three periods less four words.
    """
    n = len(words) - SHARED + 1
    if n <= 0:
        return np.empty(0, np.int64)
    mixed = text[:n].astype(np.uint64)
    for i in range(SHARED):
        mixed = (mixed ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = np.flatnonzero(text[:n] == text[SHARED - 1 :])
    order = inside[np.argsort(mixed[inside], kind="stable")]
    again = mixed[order[1:]] == mixed[order[:-1]]
    distance = np.zeros(n + 1, np.int64)
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    # Number of neighbouring places that all come back, for each of them.
    edges = np.flatnonzero(np.diff(np.r_[False, distance > 0]))
    first, last = edges[::2], edges[1::2]
    row = np.repeat(last - first, last - first)
    places = np.flatnonzero(distance)
    return np.unique(text[places[row >= (LEAST_PERIODS - 1) * distance[places] - SHARED + 1]])


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` in the order of what follows there, by doubling the length compared."""
    order = np.argsort(symbols, kind="stable")
    ranked, step = symbols[order], 1
    # The rank of a place is that of the first one equal to it so far.
    rank = np.full(len(symbols) + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], np.arange(len(order)), 0))
    tied = order
    while True:
        size = np.bincount(rank[tied], minlength=1)
        tied = tied[size[rank[tied]] > 1]
        if not len(tied):
            out = np.empty(len(symbols), np.int64)
            out[rank[:-1]] = np.arange(len(symbols))
            return out
        group, after = rank[tied], rank[np.minimum(tied + step, len(symbols))]
        by = np.lexsort((after, group))
        tied, group, after = tied[by], group[by], after[by]
        at = np.arange(len(tied))
        new_group = np.r_[True, group[1:] != group[:-1]]
        new = new_group | np.r_[True, after[1:] != after[:-1]]
        start = np.maximum.accumulate(np.where(new_group, at, 0))
        rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - start
        step *= 2


def shared_lengths(symbols: list[int], order: list[int]) -> list[int]:
    """How many symbols each suffix in ``order`` shares with the next one; 0 for the last."""
    follower = [-1] * len(order)
    for a, b in zip(order, order[1:], strict=False):
        follower[a] = b
    shared, length, end = [0] * len(order), 0, len(order)
    for place, other in enumerate(follower):
        if other < 0:
            length = 0
            continue
        while max(place, other) + length < end and symbols[place + length] == symbols[other + length]:
            length += 1
        shared[place] = length
        length = max(length - 1, 0)
    return [shared[place] for place in order]


def close_pairs(a: list[int], b: list[int], length: int, left: list[int]) -> Iterator[tuple[int, int]]:
    """Start and distance of the maximal pairs between two children of an interval of ``length`` words.

    Equal substrings at most a third of their length apart repeat with their
    smallest period, so a partner is the nearest place on either side. It counts
    if it is in another class, that is, has another word to its left.
    """
    for place in a:
        at = bisect(b, place)
        for other in b[max(at - 1, 0) : at + 1]:
            distance = abs(place - other)
            if (
                (LEAST_PERIODS - 1) * distance <= length
                and length + distance >= LEAST_WORDS
                and left[place] != left[other]
            ):
                yield min(place, other), distance


def runs_of(symbols: np.ndarray) -> list[Run]:
    """``start, length, period`` of every run, by start and period.

    Several texts may stand one after another if they have no symbol in common.
    """
    order = sorted_suffixes(symbols).tolist()
    listed = symbols.tolist()
    left = [-1, *listed]
    found: dict[tuple[int, int], int] = {}
    # Children of intervals that are still open: their places in text order, and what they share with the next one.
    waiting: list[tuple[list[int], int]] = []
    for place, shared in zip(order, shared_lengths(listed, order), strict=True):
        places = [place]
        while waiting and waiting[-1][1] >= shared:
            others, length = waiting.pop()
            small, large = sorted((places, others), key=len)
            for start, period in close_pairs(small, large, length, left):
                # A multiple of the period gives the same stretch.
                stretch = (start, length + period)
                found[stretch] = min(period, found.get(stretch, period))
            if len(small) < 8:
                for x in small:
                    insort(large, x)
            else:
                large.extend(small)
                large.sort()
            places = large
        if shared >= SHARED:
            waiting.append((places, shared))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = [len(t) for t in texts]
    words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, sum(sizes))
    text = np.repeat(np.arange(len(texts)), sizes)
    chosen = may_repeat(words, text)
    out: list[list[Run]] = [[] for _ in texts]
    if len(chosen):
        kept = np.isin(text, chosen)
        # Numbered anew, so that texts have no symbol in common.
        found = runs_of(np.unique(text[kept] * len(numbers) + words[kept], return_inverse=True)[1])
        ends = np.cumsum([sizes[c] for c in chosen])
        for start, length, period in found:
            at = int(np.searchsorted(ends, start, "right"))
            out[chosen[at]].append((start - int(ends[at]) + sizes[chosen[at]], length, period))
    return out


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The text without the words that any run repeats, with one space between words."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with columns ``runs`` (``start, length, period`` in words, from 0) and ``collapsed``, the text without repetitions.

    Words are parted by ASCII white space. Of each run its first period stays.
    Null and empty texts have no runs and collapse to an empty text. Every row
    is worked on by itself, so repeated rows get equal results and an empty table
    stays empty; columns that are already called ``runs`` or ``collapsed`` are replaced.
    """
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def blocks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
        block, size = [], 0
        for text in texts:
            block.append((text or "").encode("utf-8", "surrogatepass").split())
            size += len(block[-1])
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
        yield block

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        runs, short = [], []
        for block in blocks(texts.to_pylist()):
            for words, found in zip(block, runs_of_texts(block), strict=True):
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                short.append(collapsed(words, found))
        columns = [pa.array(runs, pa.list_(kind)), pa.array(short, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, names=["runs", "collapsed"])

    # Not to be repeated for each use of the two columns.
    found = docs.withColumn("_found", collapse.asNondeterministic()("text"))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def repetition_summary(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the first of those of equal length; its four columns are null where there is no run.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.try_element_at(
        F.array_sort(
            F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))
        ),
        F.lit(1),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        (-F.col("_longest.n")).alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("-_longest.n * 1000 div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
