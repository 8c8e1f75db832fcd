"""Classify text quality by co-training two classifiers with different views of a document.

One view sees the text content: how often each byte occurs, and how varied the
words are. The other sees only the page metadata: source, language and stated
size. Both start from a sample of labelled documents. In each round they go over
all other documents, and each learns from those that the other one is sure of.
At the end both are calibrated on labelled documents set aside before, and their
evidence is added up.

A document teaches by its share of a sum, so a round sends a few hundred numbers
to the driver, whatever the size of the corpus.
"""

from __future__ import annotations

import dataclasses
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotelake.llm.common import fit_logistic, labelled_sample, logistic, read_table

#: Places that sources and languages are hashed to.
HASHED = 32


def content_view(text: str) -> np.ndarray:
    """Profile of the bytes of a text, and the shares of distinct words and distinct word pairs."""
    raw = text.encode("utf-8", "surrogatepass")
    profile = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(len(raw), 1)
    words = raw.split()
    n = max(len(words), 1)
    variety = [len(set(words)) / n, len(set(zip(words, words[1:], strict=False))) / n, len(raw) / n / 10, math.log1p(n) / 10]
    return np.concatenate([np.sqrt(profile), variety])


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Source and language by hash, and the stated size."""
    out = np.zeros(2 * HASHED + 1)
    out[zlib.crc32((source or "").encode()) % HASHED] = 1
    out[HASHED + zlib.crc32((lang or "").encode()) % HASHED] = 1
    out[-1] = math.log1p(max(n_chars or 0, 0)) / 5
    return out


def both_views(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """One matrix for each view of ``rows`` (``COLUMNS``); there has to be a row."""
    return np.array([content_view(r[0] or "") for r in rows]), np.array([metadata_view(*r[1:]) for r in rows])


COLUMNS = ["text", "lang", "source", "n_chars"]


@dataclasses.dataclass
class QualityModel:
    """Weights of the two views, and how much their outcomes count together."""

    content: np.ndarray
    metadata: np.ndarray
    together: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Rows of combined, content and metadata probabilities that a document is good."""
        a = content @ self.content[:-1] + self.content[-1]
        b = metadata @ self.metadata[:-1] + self.metadata[-1]
        both = np.clip(np.stack([a, b], 1), -20, 20) @ self.together[:-1] + self.together[-1]
        return np.stack([logistic(both), logistic(a), logistic(b)], 1)


def probability(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return logistic(view @ weights[:-1] + weights[-1])


def pulls(docs: DataFrame, fits: list[np.ndarray], sure: float) -> dict[tuple[int, int], np.ndarray]:
    """For each view and label: how many ``docs`` the other view gives that label for sure, and the sum of their gradients."""

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {(k, label): np.zeros(len(fits[k]) + 1) for k in (0, 1) for label in (0, 1)}
        for batch in batches:
            if not batch.num_rows:
                continue
            views = both_views(list(zip(*(c.to_pylist() for c in batch.columns), strict=True)))
            p = [probability(v, w) for v, w in zip(views, fits, strict=True)]
            for (k, label), total in sums.items():
                told = p[1 - k] >= sure if label else p[1 - k] <= 1 - sure
                error = p[k][told] - label
                total += np.concatenate([[told.sum()], error @ views[k][told], [error.sum()]])
        for (k, label), total in sums.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * n, pa.int32()), pa.array([label] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(total)],
                names=["view", "label", "at", "value"],
            )

    parts = docs.select(*COLUMNS).mapInArrow(of_part, "view int, label int, at int, value double")
    out = {(k, label): np.zeros(len(fits[k]) + 1) for k in (0, 1) for label in (0, 1)}
    for row in parts.groupBy("view", "label", "at").agg(F.sum("value").alias("value")).collect():
        out[row["view"], row["label"]][row["at"]] = row["value"]
    return out


def learn(view: np.ndarray, y: np.ndarray, weights: np.ndarray, told: list[np.ndarray], share: float, penalty: float = 0.1) -> np.ndarray:
    """``weights`` after one Newton step on the labelled rows and on what the other view told (for labels 0 and 1).

    All documents told of a label count together as ``share`` of the rows that
    have it, or as ``share`` of a row each if they are fewer.
    """
    x = np.hstack([view, np.ones((len(view), 1))])
    p = logistic(x @ weights)
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    gradient = x.T @ (p - y) + ridge * weights
    for label, found in enumerate(told):
        gradient += share * min(1.0, (y == label).sum() / max(found[0], 1.0)) * found[1:]
    curvature = (1 + share) * (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
    step = np.linalg.solve(curvature, gradient)
    return weights - step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 20_000, rounds: int = 3, sure: float = 0.95, share: float = 0.3
) -> QualityModel | float:
    """Co-train on documents labelled ``quality`` 0 or 1 and on all others.

    At most ``max_rows`` labelled documents of at most ``max_chars`` characters
    are read as examples. Every other document takes part in each of the
    ``rounds`` with its whole text: a view learns from it if the other view gives
    one label a probability of ``sure`` or more. ``share`` is what such labels
    count beside true ones. A third of the examples is set aside and used only
    to weigh the views against each other, so neither is trusted for what it
    learnt by heart. Where only one label occurs the result is its share, as a
    fixed score.
    """
    rows = labelled_sample(docs, labels, "quality", COLUMNS, max_rows, max_chars)
    y = np.array([r["_label"] for r in rows], float)
    if len(set(y)) < 2 or len(y) < 12:
        return float(y.mean()) if len(y) else 0.5
    views = both_views([tuple(r[c] for c in COLUMNS) for r in rows])
    aside = np.arange(len(y)) % 3 == 2
    fits = [fit_logistic(v[~aside], y[~aside], penalty=0.1) for v in views]
    # At most max_rows ids.
    examples = docs.sparkSession.createDataFrame([(r["doc_id"],) for r in rows], StructType([StructField("_example", docs.schema["doc_id"].dataType)]))
    others = docs.join(F.broadcast(examples), F.col("doc_id") == F.col("_example"), "left_anti")
    for _ in range(rounds):
        told = pulls(others, fits, sure)
        fits = [learn(views[k][~aside], y[~aside], fits[k], [told[k, 0], told[k, 1]], share) for k in (0, 1)]
    inner = np.stack([v[aside] @ w[:-1] + w[-1] for v, w in zip(views, fits, strict=True)], 1)
    return QualityModel(*fits, fit_logistic(np.clip(inner, -20, 20), y[aside], penalty=0.1))


def score_quality(docs: DataFrame, model: QualityModel | float) -> DataFrame:
    """``docs`` with a column ``quality``: struct of ``score``, ``content`` and ``metadata``, each from 0 to 1.

    Every row is scored over its whole text. Nulls count as an empty text, an
    unnamed source or language, and a size of zero. Repeated rows get equal
    scores, an empty table stays empty, and a column ``quality`` that ``docs``
    has already is replaced.
    """
    kind = pa.struct([(name, pa.float64()) for name in ("score", "content", "metadata")])

    @F.arrow_udf("struct<score: double, content: double, metadata: double>")
    def scored(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        if isinstance(model, float) or not len(text):
            out = np.full((len(text), 3), model if isinstance(model, float) else 0.0)
        else:
            out = model.score(*both_views(list(zip(*(c.to_pylist() for c in (text, lang, source, n_chars)), strict=True))))
        return pa.StructArray.from_arrays([pa.array(out[:, i]) for i in range(3)], fields=list(kind))

    return docs.withColumn("quality", scored(*COLUMNS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: the combined score, each view's own, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", *COLUMNS)
    scored = score_quality(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        F.col("quality.score").alias("score"),
        (F.col("quality.score") >= 0.5).alias("kept"),
        F.col("quality.content").alias("content_score"),
        F.col("quality.metadata").alias("metadata_score"),
    )
