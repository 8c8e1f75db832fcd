"""Judge text quality from rules that vote or abstain, weighed by how accurate they turn out to be.

Each rule looks at one figure of a text and votes good, bad or not at all. No
labels are needed: expectation-maximisation estimates, from the votes of all
documents, the share of good documents and how each rule votes on good and on
bad ones. Documents with the same votes are alike to it, so Spark counts the
patterns of votes and only that table, whose size depends on the number of
rules alone, is fitted. The outcome is the probability that a document is good.
"""

from __future__ import annotations

import dataclasses
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read_table, stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]")

FIGURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_marks",
)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found twice or more in the text, the first one included."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    total, covered = 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def figures(text: str | None) -> dict[str, int]:
    """Counts over the whole text; words are parted by ASCII white space. A null text has none."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    with_word = [line for line in lines if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, BLANKS)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(with_word) - len(set(with_word)),
        "n_repeat_words": repeated_words(words),
        "n_lines": len(with_word),
        "n_distinct_words": len(set(words)),
        "n_upper": sum(map(str.isupper, text)) if text[:1] and not text.islower() else 0,
        "n_marks": sum(map(text.count, "!?")),
    }


def with_figures(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``figures`` of the counts above."""
    kind = pa.struct([(name, pa.int64()) for name in FIGURES])

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in FIGURES) + ">")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([figures(t) for t in texts.to_pylist()], kind)

    return docs.withColumn("figures", counted("text"))


@dataclasses.dataclass(frozen=True)
class Rule:
    """Votes bad or good where its condition holds, and abstains elsewhere."""

    name: str
    bad: Column | None = None
    good: Column | None = None

    def vote(self) -> Column:
        """1 for good, 2 for bad, 0 for no vote; a null condition does not hold."""
        none = F.lit(False)
        return F.when(self.bad if self.bad is not None else none, 2).when(self.good if self.good is not None else none, 1).otherwise(0)


def default_rules() -> list[Rule]:
    """Rules over ``figures``. Those that look for one fault say nothing about texts without it."""

    def share(part: str, base: str) -> Column:
        return F.try_divide(F.col(f"figures.{part}"), F.col(f"figures.{base}"))

    symbols, repeated, lines = share("n_symbols", "n_words"), share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    length, varied = share("word_chars", "n_words"), share("n_distinct_words", "n_words")
    capitals, marks = share("n_upper", "word_chars"), share("n_marks", "n_words")
    return [
        Rule("symbols", bad=symbols > 0.1),
        Rule("repetition", bad=repeated > 0.3),
        Rule("repeated lines", bad=lines > 0.3),
        Rule("word length", bad=(length < 2.5) | (length > 12)),
        Rule("few different words", bad=varied < 0.15),
        Rule("capitals", bad=capitals > 0.4),
        Rule("exclamations", bad=marks > 0.3),
        Rule("plain prose", good=(symbols <= 0.05) & (marks <= 0.15) & (capitals <= 0.2)),
        Rule("little said twice", good=(repeated <= 0.1) & (lines <= 0.1) & (symbols <= 0.05) & (marks <= 0.15)),
    ]


@dataclasses.dataclass
class VoteModel:
    """``prior`` is the share of good documents; ``votes`` has each rule's shares of the votes 0, 1, 2 on bad and on good ones."""

    prior: float
    votes: np.ndarray

    def posterior(self, columns: list[str]) -> Column:
        """Probability of good given the votes, as an expression."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, (bad, good) in zip(columns, self.votes, strict=True):
            gains = F.array(*(F.lit(math.log(g / b)) for b, g in zip(bad, good, strict=True)))
            odds += F.element_at(gains, F.col(name) + 1)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns (rows of 0, 1, 2) and their counts.

    Documents start as probably good unless some rule calls them bad, which
    settles which of the two classes is the good one. A missing vote counts as
    well: where a rule that speaks for nearly all good texts abstains, that is a
    sign. A rule found to vote the wrong way round counts for nothing.
    """
    p = np.where((patterns == 2).any(1), 0.1, 0.9)
    cast = np.stack([patterns == v for v in range(3)], 2) * counts[:, None, None]
    votes, prior = np.full((patterns.shape[1], 2, 3), 1 / 3), 0.8
    for _ in range(rounds if len(counts) else 0):
        before, prior = prior, float(np.clip((counts @ p + 8) / (counts.sum() + 10), 0.05, 0.95))
        votes = np.stack([np.einsum("p,prv->rv", w, cast) + 0.5 for w in (1 - p, p)], 1)
        votes /= votes.sum(2, keepdims=True)
        wrong = (patterns == 2).any(0) & (votes[:, 1, 2] > votes[:, 0, 2])
        wrong |= (patterns == 1).any(0) & (votes[:, 1, 1] < votes[:, 0, 1])
        votes[wrong] = 1 / 3
        gains = np.log(votes[:, 1] / votes[:, 0])
        odds = math.log(prior / (1 - prior)) + gains[np.arange(len(gains)), patterns].sum(1)
        p = 1 / (1 + np.exp(-odds))
        if abs(prior - before) < 1e-9:
            break
    return VoteModel(prior, votes)


def judged(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id, figures, quality`` for each row; quality is the probability that the text is good.

    Accuracies are estimated over all rows. A text without words gets no votes
    and the share of good documents; an empty table gives an empty result.
    """
    rules = rules or default_rules()
    names = [f"_vote{i}" for i in range(len(rules))]
    votes = {name: rule.vote() for name, rule in zip(names, rules, strict=True)}
    # The texts are read once; what is kept of each is a row of numbers.
    counted = stored(with_figures(docs.select("doc_id", "text")).select("doc_id", "figures")).withColumns(votes)
    seen = counted.groupBy(*names).count().collect()  # at most 3 to the power of the number of rules
    patterns = np.array([[r[n] for n in names] for r in seen], int).reshape(-1, len(names))
    model = fit_votes(patterns, np.array([r["count"] for r in seen], float))
    return counted.select("doc_id", "figures", model.posterior(names).alias("quality"))


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed bounds, and whether the rules keep it."""
    found = judged(read_table(spark, folder, "documents"))
    words, repeated = F.col("figures.n_words"), F.col("figures.n_repeat_words")
    failed = (words < 50) | (100 * repeated > 50 * words)
    return found.select(
        "doc_id",
        *(f"figures.{name}" for name in FIGURES[:5]),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
