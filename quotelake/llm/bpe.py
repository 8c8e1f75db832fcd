"""Encode texts with a byte-pair vocabulary, and decode them again.

Merging a word's characters pair by pair is slow and always gives the same
tokens. The frequent words of the corpus are therefore merged once and compiled
with their tokens into a minimal acyclic transducer: an automaton that shares
beginnings and endings, and whose outputs along a path add up to the place of
the word's tokens. It is written to a file that every executor maps into memory.
Words outside it are merged exactly, so the result never depends on it.

The vocabulary is a JSON file of the ``tokenizers`` library for lower-case text
with word ends, such as ``word_bpe_49k.json``.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read_table

WORD_END = "</w>"
#: White space as Unicode has it; ``str.split`` also splits at the four separators below.
SPACE = regex.compile(r"\s+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: First and last of the letters and digits that came with Unicode 16.0, which the vocabulary's library knows and Python may not.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x116D0, 0x116E3), (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16130, 0x16139), (0x16D40, 0x16D6C), (0x16D70, 0x16D79), (0x18CFF, 0x18CFF), (0x1CCF0, 0x1CCF9),
    (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5FA),
)
#: New capitals with their small letters; the library knows those of Unicode 17.0 too.
NEW_CAPITALS = (
    {0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B}
    | {c: c + 0x20 for c in range(0x10D50, 0x10D66)}
    | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}
)
#: Closes every word of the automaton; this byte does not occur in UTF-8.
END = b"\xff"
#: Characters looked up together, and the longest word compiled, in bytes.
BLOCK_CHARS, LONGEST = 2_000_000, 64
#: Longest words, in bytes, of the tables in which words are merged side by side, and rows of a table.
WIDTHS, SIDE_BY_SIDE = (8, 12, 16, 24, 40, 100), 20_000
SHORT = WIDTHS[-1]
#: Bytes of known words that a Python worker keeps, and what each takes besides its own characters and ids.
KNOWN_BYTES, KNOWN_ENTRY = 32_000_000, 200
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
#: Stands for the rank of a pair that is never merged.
NO_RANK = 2**31 - 1


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def is_unassigned(character: str) -> bool:
    """Whether Unicode 16.0 gives the character no meaning, so that it counts as a sign, whatever newer tables say."""
    return unicodedata.category(character) == "Cn" and not any(a <= ord(character) <= b for a, b in NEW_LETTERS)


class Vocabulary:
    """Tokens, merges and splitting rules of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.tokens: dict[str, int] = content["model"]["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(content["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("tokens", "ranks", "special", "pattern")}

    @cached_property
    def splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def markers(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    @cached_property
    def letters(self) -> list[str]:
        return byte_letters()

    def words(self, chunk: str) -> list[str]:
        """Words of a piece of text without white space; special tokens stay as they are."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        out = []
        for part in self.markers.split(chunk) if self.special and "<" in chunk else [chunk]:
            if part in self.special:
                out.append(part)
            elif part:
                # Letter by letter, as the lower case of a letter does not depend on its neighbours here.
                lower = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                if lower.isprintable():
                    out.extend(self.splitter.findall(lower))
                else:
                    lower = lower.translate(NEW_CAPITALS)
                    shown = "".join("!" if is_unassigned(c) else c for c in lower)
                    out.extend(lower[slice(*found.span())] for found in self.splitter.finditer(shown))
        return out

    @cached_property
    def strings(self) -> list[str]:
        """The string of each token, by its id."""
        names = {i: t for t, i in (self.tokens | self.special).items()}
        return [names.get(i, "") for i in range(max(names) + 1)]

    def decode(self, ids: list[int]) -> str:
        """The token strings, one space apart."""
        return " ".join(map(self.strings.__getitem__, ids))

    def merge(self, word: str) -> list[int]:
        """Token ids of a word: the pair of the lowest rank is joined first, the leftmost of equals."""
        if word in self.special:
            return [self.special[word]]
        parts = [self.letters[b] for b in word.encode("utf-8", "surrogatepass")]
        parts[-1] += WORD_END
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i, p) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if (r := self.ranks.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, (parts[a], parts[b])))
        return [self.tokens[p] for p in parts if p]

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each mergeable pair as one number, sorted, with its rank and the token it becomes; a pair no text has ends them."""
        found = sorted(
            (self.tokens[a] << 32 | self.tokens[b], rank, self.tokens[a + b]) for (a, b), rank in self.ranks.items()
        )
        pairs, ranks, joined = np.array([*found, (2**62, NO_RANK, 0)], np.int64).T.copy()
        return pairs, ranks.astype(np.int32), joined

    @cached_property
    def bytes(self) -> np.ndarray:
        """Token of each byte inside a word, and of each byte at its end."""
        return np.array([[self.tokens[c + end] for c in self.letters] for end in ("", WORD_END)], np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of tokens, and its place in ``pairs``; a negative token has no pair."""
        pairs, ranks, _ = self.pairs
        wanted = left << 32 | right
        at = np.searchsorted(pairs, wanted)
        at[at == len(pairs)] = 0
        return np.where((pairs[at] == wanted) & (left >= 0) & (right >= 0), ranks[at], NO_RANK), at

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Token ids of many words as 32-bit numbers, as :meth:`merge` gives them.

        Words of similar length are merged side by side, one pair of each at a time.
        """
        out: list[bytes] = [b""] * len(words)
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([0 if w in self.special else len(c) for w, c in zip(words, coded, strict=True)], np.int64)
        for i in np.flatnonzero((lengths == 0) | (lengths > SHORT)).tolist():
            out[i] = np.array(self.merge(words[i]), np.int32).tobytes()
        for shortest, longest in zip((0, *WIDTHS), WIDTHS, strict=False):
            chosen = np.flatnonzero((lengths > shortest) & (lengths <= longest))
            for at in range(0, len(chosen), SIDE_BY_SIDE):
                some = chosen[at : at + SIDE_BY_SIDE]
                symbols = self._merge_table([coded[i] for i in some], lengths[some], longest)
                kept = symbols >= 0
                ids = symbols[kept].astype(np.int32).tobytes()
                ends = (4 * np.cumsum(kept.sum(1))).tolist()
                for i, start, end in zip(some.tolist(), [0, *ends], ends, strict=False):
                    out[i] = ids[start:end]
        return out

    def _merge_table(self, coded: list[bytes], lengths: np.ndarray, width: int) -> np.ndarray:
        """One row of tokens per word; places that were merged into an earlier one, or lie past the end, are -1."""
        n, places = len(coded), np.arange(width + 2)
        # An empty place on either side spares the ends of words a case of their own.
        symbols = np.full((n, width + 2), -1, np.int64)
        inside = (places > 0) & (places <= lengths[:, None])
        symbols[inside] = self.bytes[0][np.frombuffer(b"".join(coded), np.uint8)]
        symbols[np.arange(n), lengths] = self.bytes[1][[c[-1] for c in coded]]
        before, after = np.tile(places - 1, (n, 1)), np.tile(places + 1, (n, 1))
        ranks = np.full((n, width + 2), NO_RANK, np.int32)
        found = np.full((n, width + 2), 0, np.int64)
        ranks[:, :-1], found[:, :-1] = self.look_up(symbols[:, :-1], symbols[:, 1:])
        row = np.arange(n)
        while len(row):
            i = ranks[row].argmin(1)
            going = ranks[row, i] < NO_RANK
            row, i = row[going], i[going]
            j = after[row, i]
            symbols[row, i], symbols[row, j] = self.pairs[2][found[row, i]], -1
            ranks[row, j] = NO_RANK
            k, h = after[row, j], before[row, i]
            after[row, i], before[row, k] = k, i
            ranks[row, i], found[row, i] = self.look_up(symbols[row, i], symbols[row, k])
            ranks[row, h], found[row, h] = self.look_up(symbols[row, h], symbols[row, i])
        return symbols


def split_chunks(text: str) -> list[str]:
    if any(c in text for c in SEPARATORS):
        return [c for c in SPACE.split(text) if c]
    return text.split()


def compile_lexicon(words: dict[str, list[int]]) -> np.ndarray:
    """Transducer of ``words`` with their token ids, as one array of numbers.

    Its five parts, whose lengths come first, are: transitions (state and byte in
    one number, sorted), their targets, their outputs, where the ids of each
    word start, and the ids. States with the same endings are one state.
    """
    entries = sorted((w.encode("utf-8", "surrogatepass") + END, ids) for w, ids in words.items())
    known: dict[tuple, int] = {(): 0}
    arcs: list[tuple] = [()]
    below = [1]

    def state(lo: int, hi: int, depth: int) -> int:
        if len(entries[lo][0]) == depth:
            return 0
        leaving = []
        for byte, group in groupby(range(lo, hi), key=lambda i: entries[i][0][depth]):
            first, *_, last = [*group] * 2
            leaving.append((byte, state(first, last + 1, depth + 1)))
        number = known.setdefault(tuple(leaving), len(arcs))
        if number == len(arcs):
            arcs.append(tuple(leaving))
            below.append(sum(below[s] for _, s in leaving))
        return number

    start = state(0, len(entries), 0) if entries else 0
    # The start becomes state 0 and the closed end takes its old number.
    swap = {start: 0, 0: start}
    table = []
    for number, leaving in enumerate(arcs):
        passed = 0
        for byte, target in leaving:
            table.append((swap.get(number, number) << 8 | byte, swap.get(target, target), passed))
            passed += below[target]
    table.sort()
    ids = [i for _, found in entries for i in found]
    starts = np.cumsum([0, *(len(found) for _, found in entries)])
    columns = [np.array([row[k] for row in table], np.int64) for k in range(3)]
    parts = [*columns, starts, np.array(ids, np.int64)]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer."""

    def __init__(self, numbers: np.ndarray) -> None:
        ends = np.cumsum([5, *numbers[:5]])
        self.keys, self.targets, self.outputs, self.starts, self.ids = (
            numbers[a:b] for a, b in zip(ends, ends[1:], strict=False)
        )

    @cached_property
    def coded_ids(self) -> bytes:
        return self.ids.astype(np.int32).tobytes()

    def find(self, words: list[str]) -> list[bytes | None]:
        """Token ids of each word as 32-bit numbers, or None for a word that is not in it."""
        coded = [w.encode("utf-8", "surrogatepass") + END for w in words]
        lengths = np.array([len(w) for w in coded])
        # Longer words than any compiled one fail at once.
        state, place = np.where(lengths <= LONGEST + 1, 0, -1), np.zeros(len(words), np.int64)
        joined, first = np.frombuffer(b"".join(coded), np.uint8), np.cumsum(lengths) - lengths
        for i in range(LONGEST + 1 if len(self.keys) else 0):
            at = np.flatnonzero((lengths > i) & (state >= 0))
            if not len(at):
                break
            key = state[at] << 8 | joined[first[at] + i]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            state[at] = np.where(hit, self.targets[arc], -1)
            place[at] += np.where(hit, self.outputs[arc], 0)
        if not len(self.keys):
            state[:] = -1
        hit = np.flatnonzero(state >= 0)
        starts, ends = self.starts[place[hit]], self.starts[place[hit] + 1]
        out: list[bytes | None] = [None] * len(words)
        for i, start, end in zip(hit.tolist(), (4 * starts).tolist(), (4 * ends).tolist(), strict=True):
            out[i] = self.coded_ids[start:end]
        return out


class Encoder:
    """Encodes texts on an executor, with the lexicon mapped from the file that Spark sent along."""

    def __init__(self, vocabulary: Vocabulary, file_name: str) -> None:
        self.vocabulary, self.file_name = vocabulary, file_name
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(np.load(SparkFiles.get(self.file_name), mmap_mode="r"))

    def learn(self, chunks: set[str]) -> None:
        split = {c: self.vocabulary.words(c) for c in chunks}
        words = list({w for found in split.values() for w in found})
        ids = dict(zip(words, self.lexicon.find(words), strict=True))
        unseen = [word for word, found in ids.items() if found is None]
        ids.update(zip(unseen, self.vocabulary.merge_all(unseen), strict=True))
        for chunk, found in split.items():
            coded = self.known[chunk] = ids[found[0]] if len(found) == 1 else b"".join([ids[w] for w in found])
            self.known_bytes += len(chunk) + len(coded) + KNOWN_ENTRY

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text as 32-bit numbers."""
        at = 0
        while at < len(texts):
            block, size = [], 0
            while at < len(texts) and (not block or size < BLOCK_CHARS):
                block.append(split_chunks(texts[at] or ""))
                size += len(texts[at] or "")
                at += 1
            if self.known_bytes > KNOWN_BYTES:
                self.known.clear()
                self.known_bytes = 0
            self.learn({c for chunks in block for c in chunks} - self.known.keys())
            for chunks in block:
                yield b"".join(map(self.known.__getitem__, chunks))


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, most: int) -> dict[str, list[int]]:
    """The ``most`` frequent words of all texts with their token ids; ties go by the word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words(chunks: Counter) -> pa.RecordBatch:
            found: Counter = Counter()
            for chunk, n in chunks.items():
                for word in vocabulary.words(chunk):
                    found[word] += n
            kept = [(w, n) for w, n in found.items() if len(w.encode("utf-8", "surrogatepass")) <= LONGEST and w.isprintable()]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"]
            )

        chunks: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                chunks.update(split_chunks(text or ""))
                if len(chunks) > COUNTED_WORDS:
                    yield words(chunks)
                    chunks = Counter()
        yield words(chunks)

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))

    @F.arrow_udf("array<int>")
    def merged(words: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(ids, np.int32) for ids in vocabulary.merge_all(words.to_pylist())], pa.list_(pa.int32()))

    top = counts.orderBy(F.desc("n"), "word").limit(most).select("word").repartition("word")
    return {r["word"]: r["ids"] for r in top.select("word", merged("word").alias("ids")).collect()}


def encoder_of(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int) -> Encoder:
    """An encoder whose lexicon, the frequent words of ``docs``, has been sent to all executors."""
    folder = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-"))
    path = os.path.join(folder, f"{os.path.basename(folder)}.npy")
    np.save(path, compile_lexicon(frequent_words(docs, vocabulary, lexicon_words)))
    docs.sparkSession.sparkContext.addFile(path)
    return Encoder(vocabulary, os.path.basename(path))


def encoded(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = 100_000) -> DataFrame:
    """``docs`` with a column ``tokens``, the ids of the whole text; null and empty texts have none.

    The lexicon holds the ``lexicon_words`` most frequent words of ``docs``. It
    only saves time: any other number gives the same tokens. Repeated rows get
    the same tokens, an empty table stays empty, and a column that is already
    called ``tokens`` is replaced.
    """
    encoder = encoder_of(docs, vocabulary, lexicon_words)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = list(encoder.encode(texts.to_pylist()))
        offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

    # Spark would encode anew for every use of the tokens if it could repeat the call at will.
    return docs.withColumn("tokens", encode.asNondeterministic()("text"))


def decoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with a column ``decoded``: the token strings of ``tokens``, one space apart.

    No tokens, or null, give an empty text. A column that is already called ``decoded`` is replaced.
    """

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        ids = tokens.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([vocabulary.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends, strict=False)], pa.string())

    return docs.withColumn("decoded", decode("tokens"))


def token_digests(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = 100_000) -> DataFrame:
    """``docs`` with a column ``tokenized``: the number of tokens, and digests of the ids and of the text decoded from them.

    Texts are encoded and decoded one after another, so the memory of a task
    holds the tokens of a few texts only, and no tokens travel back to Spark.
    Rows count as for :func:`encoded`.
    """
    encoder = encoder_of(docs, vocabulary, lexicon_words)
    numerals = [str(i) for i in range(len(vocabulary.strings))]
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def summed_up(texts: pa.Array) -> pa.Array:
        rows = []
        for coded in encoder.encode(texts.to_pylist()):
            ids = np.frombuffer(coded, np.int32).tolist()
            rows.append((len(ids), digest(" ".join(map(numerals.__getitem__, ids))), digest(vocabulary.decode(ids))))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], names)

    return docs.withColumn("tokenized", summed_up.asNondeterministic()("text"))


def default_vocabulary() -> Vocabulary:
    """The lower-case vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs, default_vocabulary()).select("doc_id", "tokenized.*")
