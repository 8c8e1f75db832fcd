"""Find toxic passages with a linear-chain conditional random field over words.

Documents carry labels, words do not. Word parts (whole words and word
beginnings) that occur almost only in toxic documents mark the words of those
documents; a two-state chain is trained on the words so labelled. Only
such parts have weights, so all other words behave alike and the chain passes
a run of them with one power of its transfer matrix: exact marginals at a cost
that follows the number of suspicious words, not the length of the text.

Marginals of the suspicious words are aggregated into a document score, which
is calibrated on the training documents.
"""

from __future__ import annotations

import dataclasses
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import Cache, fit_logistic, labelled_sample, logistic, read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features.
BEGINNINGS = range(3, 9)
#: Words of one training sequence; longer lines are cut.
SEQUENCE = 48

RESULT = "struct<score: double, spans: array<struct<start: int, end: int, probability: double>>>"


def word_parts(token: str) -> set[str]:
    """Features of a token: each run of letters, and its beginnings if more letters follow."""
    parts = set()
    for word in LETTERS.findall(token.lower()):
        parts.add("=" + word)
        parts.update(word[:n] for n in BEGINNINGS if len(word) > n)
    return parts


def telling_parts(texts: list[str], labels: np.ndarray, least: int = 3, share: float = 0.5) -> dict[str, int]:
    """Parts that mark toxic documents, numbered.

    A part counts if it occurs in ``least`` toxic documents and the lower
    confidence bound of the toxic share among its documents is above ``share``.
    """
    seen = (Counter(), Counter())
    for text, label in zip(texts, labels, strict=True):
        seen[int(label)].update({p for token in set(text.split()) for p in word_parts(token)})
    found = []
    for part, bad in seen[1].items():
        n, z = bad + seen[0][part], 1.64
        p = bad / n
        bound = (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        if bad >= least and bound > share:
            found.append(part)
    return {part: i for i, part in enumerate(sorted(found))}


@dataclasses.dataclass
class SpanTagger:
    """A trained chain: state 1 is toxic. ``moves[a][b]`` weighs state b after state a."""

    weights: dict[str, float]
    bias: float
    moves: list[list[float]]
    calibration: list[float]

    def __post_init__(self) -> None:
        self.tokens = Cache(self.weigh)
        toxic = math.exp(self.bias)
        step = np.array(self.moves) * [1.0, toxic]
        powers = [np.eye(2)]
        while len(powers) < 4000:
            nxt = powers[-1] @ step
            powers.append(nxt / nxt.sum())
            if np.abs(powers[-1] - powers[-2]).max() < 1e-16:
                break
        #: Transfer over n words without weights; past the end it no longer changes.
        self.powers = [[float(v) for v in p.ravel()] for p in powers]

    def weigh(self, token: str) -> float:
        return sum(self.weights.get(p, 0.0) for p in word_parts(token))

    def suspicious(self, text: str) -> tuple[list[int], list[float], int]:
        tokens = text.split()
        found = [(i, w) for i, w in enumerate(map(self.tokens.__getitem__, tokens)) if w]
        return [i for i, _ in found], [w for _, w in found], len(tokens)

    def marginals(self, places: list[int], weights: list[float], length: int) -> list[float]:
        """Probability of the toxic state at each suspicious word, by forward and backward sums."""
        last = len(self.powers) - 1
        (m00, m01), (m10, m11) = self.moves
        emitted = [math.exp(min(self.bias + w, 60.0)) for w in weights]
        ahead, a, b, before = [], 1.0, 0.0, -1
        for i, e in zip(places, emitted, strict=True):
            p00, p01, p10, p11 = self.powers[min(i - before - 1, last)]
            a, b = a * p00 + b * p10, a * p01 + b * p11
            a, b = a * m00 + b * m10, (a * m01 + b * m11) * e
            a, b, before = a / (a + b), b / (a + b), i
            ahead.append((a, b))
        out, c, d, after = [0.0] * len(places), 1.0, 1.0, length
        for k in range(len(places) - 1, -1, -1):
            p00, p01, p10, p11 = self.powers[min(after - places[k] - 1, last)]
            c, d = p00 * c + p01 * d, p10 * c + p11 * d
            c, d = c / (c + d), d / (c + d)
            a, b = ahead[k]
            out[k] = b * d / (a * c + b * d)
            c, d, after = m00 * c + m01 * emitted[k] * d, m10 * c + m11 * emitted[k] * d, places[k]
        return out

    def summary(self, marginals: list[float]) -> list[float]:
        return [max(marginals, default=0.0), math.log1p(sum(marginals))]

    def score(self, marginals: list[float]) -> float:
        *slopes, start = self.calibration
        value = start + sum(a * b for a, b in zip(slopes, self.summary(marginals), strict=True))
        return float(logistic(np.array(value)))

    def tag(self, text: str | None) -> dict:
        places, weights, length = self.suspicious(text or "")
        marginals = self.marginals(places, weights, length)
        spans = []
        if any(p >= 0.5 for p in marginals):
            at, before = dict(zip(places, marginals, strict=True)), -2
            for i, m in enumerate(re.finditer(r"\S+", text)):
                if (p := at.get(i, 0.0)) >= 0.5:
                    if before == i - 1:
                        spans[-1] |= {"end": m.end(), "probability": max(p, spans[-1]["probability"])}
                    else:
                        spans.append({"start": m.start(), "end": m.end(), "probability": p})
                    before = i
        return {"score": self.score(marginals), "spans": spans}


def _sequences(texts: list[str], labels: np.ndarray, parts: dict[str, int], most: int):
    """Training sequences: those with marked words first, then as many others, ``most`` at most."""
    numbers = Cache(lambda token: tuple(parts[p] for p in word_parts(token) if p in parts))
    marked, plain = [], []
    for text, label in zip(texts, labels, strict=True):
        for line in text.split("\n"):
            tokens = line.split()
            for at in range(0, len(tokens), SEQUENCE):
                found = [numbers[t] for t in tokens[at : at + SEQUENCE]]
                (marked if any(found) else plain).append((found, int(label)))
    step = max(1, len(marked) // (most // 2))
    marked = marked[::step]
    return marked + plain[:: max(1, len(plain) // max(len(marked), 50))]


def _fit_chain(sequences: list, n_parts: int, rounds: int = 80):
    """Maximum-likelihood weights by gradient ascent on forward-backward marginals."""
    n, t = len(sequences), SEQUENCE
    truth, real = np.zeros((n, t)), np.zeros((n, t))
    rows, parts = [], []
    for s, (found, label) in enumerate(sequences):
        real[s, : len(found)] = 1
        for i, numbers in enumerate(found):
            truth[s, i] = label if numbers else 0
            rows.extend([s * t + i] * len(numbers))
            parts.extend(numbers)
    rows, parts = np.array(rows, int), np.array(parts, int)
    theta = np.concatenate([np.zeros(n_parts), [-3.0], [0.0, -3.0, -0.5, -0.5]])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    pairs = [(truth[:, :-1] == a) & (truth[:, 1:] == b) & (real[:, 1:] > 0) for a in (0, 1) for b in (0, 1)]
    observed = np.array([p.sum() for p in pairs], float)
    for step in range(1, rounds + 1):
        w, bias, move = theta[:n_parts], theta[n_parts], np.exp(theta[n_parts + 1 :]).reshape(2, 2)
        emit = np.bincount(rows, w[parts], n * t).reshape(n, t) + bias
        emit = np.exp(np.clip(emit, -30, 30))
        ahead, behind = np.zeros((t, n, 2)), np.ones((t, n, 2))
        state = np.tile([1.0, 0.0], (n, 1))
        for i in range(t):
            state = state @ move
            state[:, 1] *= emit[:, i]
            state /= state.sum(1, keepdims=True)
            ahead[i] = state
        expected = np.zeros((2, 2))
        for i in range(t - 2, -1, -1):
            on = behind[i + 1] * np.stack([np.ones(n), emit[:, i + 1]], 1)
            joint = ahead[i][:, :, None] * move[None] * on[:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            expected += (joint * real[:, i + 1, None, None]).sum(0)
            back = on @ move.T
            inside = real[:, i + 1, None] > 0
            behind[i] = np.where(inside, back / back.sum(1, keepdims=True), 1.0)
        toxic = (ahead * behind)[:, :, 1] / (ahead * behind).sum(2)
        missed = (truth - toxic.T) * real
        gradient = np.concatenate(
            [np.bincount(parts, missed.ravel()[rows], n_parts), [missed.sum()], observed - expected.ravel()]
        ) / n - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta += 0.25 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta[:n_parts], float(theta[n_parts]), np.exp(theta[n_parts + 1 :]).reshape(2, 2)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_chars: int = 20_000) -> SpanTagger:
    """Fit a tagger to documents labelled ``toxic`` 0 or 1.

    It reads at most ``max_rows`` labelled documents of at most ``max_chars``
    characters. Without documents of both labels every score is the share of
    toxic labels seen, or 0 if there are none.
    """
    rows = labelled_sample(docs, labels, "toxic", ["text"], max_rows, max_chars)
    texts, y = [r["text"] or "" for r in rows], np.array([r["_label"] for r in rows], float)
    parts = telling_parts(texts, y) if 0 < y.sum() < len(y) else {}
    if not parts:
        share = min(max(y.mean(), 1e-6), 1 - 1e-6) if len(y) else 1e-6
        return SpanTagger({}, -5.0, [[1.0, 0.1], [0.5, 0.5]], [0.0, 0.0, math.log(share / (1 - share))])
    weights, bias, moves = _fit_chain(_sequences(texts, y, parts, most=6000), len(parts))
    named = {p: float(weights[i]) for p, i in parts.items()}
    tagger = SpanTagger(named, bias, moves.tolist(), [0.0, 0.0, 0.0])
    x = np.array([tagger.summary(tagger.marginals(*tagger.suspicious(t))) for t in texts])
    calibration = fit_logistic(x, y, penalty=1e-2)
    return SpanTagger(named, bias, moves.tolist(), calibration.tolist())


def score_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """``docs`` with a column ``toxicity``: score from 0 to 1, and toxic spans as offsets into the text.

    Every row is scored over its whole text; a null or empty text has no spans
    and the score of a text without suspicious words. All other columns stay.
    """
    kind = pa.struct(
        [
            ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))),
        ]
    )

    @F.arrow_udf(RESULT)
    def tagged(texts: pa.Array) -> pa.Array:
        return pa.array([tagger.tag(t) for t in texts.to_pylist()], kind)

    return docs.withColumn("toxicity", tagged("text"))


def held_out(doc_id: str) -> F.Column:
    """Documents kept out of training, a third chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a tagger that never saw the labels of the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"),
    )
