"""Find benchmark items inside documents, also where a few characters differ.

Texts are compared without case, white space and ASCII punctuation. An item of
m characters may differ by an error budget of k edits. Cut into k + 1 pieces,
at least one piece must occur unchanged in any passage within that budget, so
an automaton over all pieces finds every candidate in one pass over a text.
Each candidate window is then measured with Myers' bit-parallel edit distance.
Items too short for edits, such as a plain question, are found word by word.

Items are sent to the executors in blocks of bounded size; a larger benchmark
takes more passes over the documents, not more memory. The result of a pass is
written to the shared folder before the next one.
"""

from __future__ import annotations

import dataclasses
import string
from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read_table, stored

#: Bytes that do not count: ASCII white space, punctuation and control characters.
IGNORED = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)
SPACED = bytes(32 if b in IGNORED else b for b in range(256))
#: Characters of benchmark text in one block.
BLOCK_CHARS = 4_000_000

MATCHES = "array<struct<item_id: bigint, distance: int>>"


def squeezed(text: str | None) -> str:
    """Lower-case text without ignored characters, one character per UTF-8 byte."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, IGNORED).decode("latin-1")


def spaced(text: str | None) -> str:
    """The words of a text in lower case, without ignored characters, with one space before and after each."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(SPACED).split()
    return f" {b' '.join(words).decode('latin-1')} "


def least_distance(pattern: str, text: str, limit: int) -> int:
    """Least edit distance between ``pattern`` and any part of ``text``, ``limit`` + 1 if it is greater.

    Myers' algorithm: one step per character of ``text``, with a column of the
    distance table held as bits of two numbers.
    """
    if pattern in text:
        return 0
    m = len(pattern)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance, best = full, 0, m, m
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        grown, shrunk = down | ~(across | up) & full, up & across
        distance += bool(grown & top) - bool(shrunk & top)
        best = min(best, distance)
        # The text may start anywhere, so nothing is carried into the first row.
        grown, shrunk = grown << 1 & full, shrunk << 1 & full
        up, down = shrunk | ~(equal | down | grown) & full, grown & (equal | down)
    return min(best, limit + 1)


@dataclasses.dataclass
class ItemFinder:
    """Finds the ``items`` (id, squeezed text) within ``error_rate`` edits per character, and the ``short`` ones (id, spaced text) unchanged."""

    items: list[tuple[int, str]]
    short: list[tuple[int, str]]
    error_rate: float

    def budget(self, item: str) -> int:
        return int(len(item) * self.error_rate)

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            n = self.budget(item) + 1
            cuts = [len(item) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                found.setdefault(item[a:b], []).append((number, b))
        automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            automaton.add_word(piece, uses)
        automaton.make_automaton()
        return automaton

    @cached_property
    def phrases(self) -> ahocorasick.Automaton:
        names: dict[str, list[int]] = {}
        for name, item in self.short:
            names.setdefault(item, []).append(name)
        automaton = ahocorasick.Automaton()
        for item, found in names.items():
            automaton.add_word(item, found)
        automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {"items": self.items, "short": self.short, "error_rate": self.error_rate}

    def find(self, text: str | None) -> list[dict]:
        """Items in the text with their distances, by id."""
        found = {name: 0 for _, names in self.phrases.iter(spaced(text)) for name in names} if self.short else {}
        text = squeezed(text)
        starts: dict[int, set[int]] = {}
        for end, uses in self.pieces.iter(text) if self.items and text else ():
            for number, b in uses:
                starts.setdefault(number, set()).add(end + 1 - b)
        for number, places in starts.items():
            name, item = self.items[number]
            budget = self.budget(item)
            best, reach = budget + 1, -1
            for start in sorted(places):
                # Windows that overlap by more than their slack were covered by the one before.
                if start <= reach:
                    continue
                window = text[max(0, start - budget) : start + len(item) + 2 * budget + 1]
                best, reach = min(best, least_distance(item, window, budget)), start + budget // 2
                if best == 0:
                    break
            if best <= budget:
                found[name] = min(best, found.get(name, best))
        return [{"item_id": k, "distance": v} for k, v in sorted(found.items())]


def finders(items: DataFrame, error_rate: float, least_chars: int, least_words: int) -> Iterator[ItemFinder]:
    """A finder for each ``BLOCK_CHARS`` characters of items, one at least; items without an id are left out."""
    usable = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted((r["item_id"], r["text"]) for r in rows)
        long = [(i, t) for i, t in ((i, squeezed(t)) for i, t in texts) if len(t) >= least_chars]
        short = [(i, spaced(t)) for i, t in texts if len(squeezed(t)) < least_chars and len(spaced(t).split()) >= least_words]
        yield ItemFinder(long, short, error_rate)


def search(finder: ItemFinder) -> Column:
    """The matches in the column ``text``."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    @F.arrow_udf(MATCHES)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([finder.find(t) for t in texts.to_pylist()], kind)

    return found("text")


def benchmark_matches(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.05, least_chars: int = 30, least_words: int = 5
) -> DataFrame:
    """``docs`` with ``item_id, distance`` for each benchmark item found in a row's text.

    Rows without a match are left out, a row with several matches repeats. All
    texts are searched whole. Items of fewer than ``least_chars`` letters and
    digits have to occur word by word; with fewer than ``least_words`` words they
    say nothing about where a text comes from and are not searched for. Null and
    empty texts match nothing, and columns already called ``item_id`` or
    ``distance`` are replaced.
    """
    parts: list[DataFrame] = []
    for finder in finders(items, error_rate, least_chars, least_words):
        parts[-1:] = map(stored, parts[-1:])
        matched = docs.withColumn("_match", F.explode(search(finder)))
        parts.append(matched.withColumns({"item_id": F.col("_match.item_id"), "distance": F.col("_match.distance")}).drop("_match"))
    return reduce(DataFrame.unionByName, parts)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edit distance."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, folder, "benchmark")).select("doc_id", "item_id", "distance")


def without_benchmark(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.05, least_chars: int = 30, least_words: int = 5
) -> DataFrame:
    """``docs`` without the rows whose own text holds a benchmark item, whatever their ids.

    Items count as for :func:`benchmark_matches`.
    """
    for number, finder in enumerate(finders(items, error_rate, least_chars, least_words)):
        docs = (stored(docs) if number else docs).where(F.size(search(finder)) == 0)
    return docs
