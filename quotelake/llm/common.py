"""Helpers shared by the corpus operators: tables, stored intermediate results, caches, logistic fits."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.workspace import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, read by Spark so that any store it knows will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Cache(dict):
    """Results of a function by key. It starts anew at ``most`` entries, so its memory is bounded."""

    def __init__(self, compute: Callable[[Hashable], object], most: int = 400_000) -> None:
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, columns: list[str], max_rows: int, max_chars: int
) -> list:
    """At most ``max_rows`` labelled documents of at most ``max_chars`` characters, as rows.

    The choice follows a hash of the id, so it is the same in every run. Labels
    other than 0 and 1 are left out; an id labelled twice takes the greater label.
    """
    picked = (
        labels.where(F.col(target).isin(0, 1))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(target).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    text = F.coalesce("text", F.lit(""))
    return (
        docs.where(F.length(text) <= max_chars)
        # At most max_rows pairs of numbers: small by construction.
        .join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "_label", *columns)
        .collect()
    )


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, penalty: float = 1.0, steps: int = 12
) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last coefficient is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.ones(len(x)) if weights is None else weights
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ beta)
        gradient = x.T @ (w * (y - p)) - ridge * beta
        curvature = (x * (w * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return beta
