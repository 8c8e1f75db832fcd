"""Clean a corpus and turn it into tokens: five stages, each working on what the one before kept.

``run`` writes the result of every stage to the shared folder and reads it back
for the next, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, decontamination, simhash, surrogates, toxicity
from quotelake.llm.common import read_table
from quotelake.sources.workspace import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below a toxicity of 0.7, by a tagger trained on the labelled ones."""
    tagger = toxicity.train(docs, read_table(spark, folder, "labels").where(~toxicity.held_out("doc_id")))
    return toxicity.score_toxicity(docs, tagger).where("toxicity.score < 0.7").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new length."""
    hidden = surrogates.replace_personal_data(docs).drop("n_replaced")
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encoded(docs, bpe.default_vocabulary()).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", hide_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, root = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
