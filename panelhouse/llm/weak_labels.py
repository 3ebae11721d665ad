"""Quality classifier without hand-made labels.

Several heuristic labellers vote good, bad or nothing on each document.  Expectation-maximisation over the counts of
all vote patterns estimates how accurate each labeller is, and so how probably each pattern means a good text.  A
linear scorer over hashed byte trigrams learns these probabilities from a sample and then judges every document,
also where the labellers are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.tables import free_name, table

#: Documents that the scorer is fitted on, about; the labellers' accuracies come from all documents.
FIT_ROWS = 3000
#: Documents whose score is lower are rejected.
THRESHOLD = 0.5
#: A labeller calls at most this share of good texts bad.  Their limits are set wide enough for that; without this
#: bound, a fault that only one labeller sees would be voted down by the others.
FALSE_ALARMS = 0.001
BUCKETS = 1 << 15
#: Trigrams below which a text counts for less than half.
SHORT_TEXT = 100
GOOD, BAD, SILENT = 1, 0, -1

_UPPER, _LETTERS = (bytes(range(*r)) for r in ((65, 91), (65, 123)))
_SYMBOLS = b"#*$%&|<>{}[]=~^_\\/@+!"


def _vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> int:
    """Good inside the first range, bad outside the second one, silent between them."""
    return GOOD if good[0] <= value <= good[1] else SILENT if bad[0] <= value <= bad[1] else BAD


def _count(data: bytes, kinds: bytes) -> int:
    return len(data) - len(data.translate(None, kinds))


def _variety(words: list[bytes]) -> float:
    """The mean share of different words over stretches of 200 words, so that length does not matter."""
    parts = [words[i:i + 200] for i in range(0, len(words), 200)]
    return sum(len(set(p)) for p in parts) / len(words)


def votes(text: str | None) -> list[int]:
    """Each labeller's vote: symbols, capitals, sentence ends, variety of words, length of words.

    All are silent on texts of fewer than ten words.
    """
    data = (text or "").encode()
    words = data.split()
    if len(words) < 10:
        return [SILENT] * 5
    dense = sum(map(len, words))
    return [
        _vote(_count(data, _SYMBOLS) / dense, (0, 0.02), (0, 0.08)),
        _vote(_count(data, _UPPER) / max(1, _count(data, _LETTERS)), (0, 0.15), (0, 0.5)),
        _vote((data.count(b". ") + data.count(b".\n") + data.endswith(b".")) / len(words), (0.02, 0.5), (0.005, 1)),
        _vote(_variety(words), (0.35, 1), (0.1, 1)),
        _vote(dense / len(words), (3, 9), (2, 14)),
    ]


@dataclass(frozen=True)
class LabelModel:
    """How often texts are good, and how likely each labeller that votes says so of bad and good texts."""

    good: float
    chances: np.ndarray  # labeller, class (bad, good), vote (bad, good)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of votes."""
        said = np.log(self.chances[np.arange(patterns.shape[1])[None, :], :, np.maximum(patterns, 0)])
        each = np.where((patterns == SILENT)[:, :, None], 0, said).sum(1)
        odds = each[:, 1] - each[:, 0] + np.log(self.good / (1 - self.good))
        return 1 / (1 + np.exp(-odds))


def fit_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns and how many documents show each."""
    belief = np.where((patterns == BAD).any(1), 0.001, 0.999)  # most faults show to one labeller only
    model = None
    for _ in range(rounds):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        shown = np.stack([patterns == v for v in (BAD, GOOD)], 2).astype(float)
        chances = np.einsum("cp,plv->lcv", weight, shown) + 0.1
        good = (weight[1].sum() + 1) / (weight.sum() + 2)
        chances /= chances.sum(2, keepdims=True)
        chances[:, 1, BAD] = np.minimum(chances[:, 1, BAD], FALSE_ALARMS)
        chances[:, 1, GOOD] = 1 - chances[:, 1, BAD]
        model = LabelModel(float(good), chances)
        belief = model.posterior(patterns)
    return model


def buckets_of(text: str | None) -> np.ndarray:
    """The hashed byte trigrams of a text, in order."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    mixed = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of the trigrams' shares; a short text says little, so its shares are small."""
    return np.sqrt(counts / (counts.sum() + SHORT_TEXT))


def fit_scorer(texts: list[str | None], goals: np.ndarray, bias: float, steps: int = 200) -> np.ndarray:
    """Weights of a logistic regression of ``goals`` (probabilities) on the texts' trigram shares.

    ``bias`` is the score of a text that says nothing.
    """
    found = [np.unique(buckets_of(t), return_counts=True) for t in texts]
    rows = np.repeat(np.arange(len(found)), [len(b) for b, _ in found])
    at = np.concatenate([b for b, _ in found] + [np.zeros(0, np.uint32)]).astype(np.int64)
    share = np.concatenate([_shares(c) for _, c in found] + [np.zeros(0)])
    weights, size = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    for _ in range(steps):
        scores = np.bincount(rows, share * weights[at], len(found)) + bias
        error = (1 / (1 + np.exp(-scores)) - goals) / max(1, len(found))
        slope = np.bincount(at, share * error[rows], BUCKETS) + 1e-6 * weights
        size += slope ** 2
        weights -= slope / np.sqrt(size)
    return weights


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """The probability of a good text; zero without any word."""
    if not text or text.isspace():
        return 0.0
    count = np.bincount(buckets_of(text), minlength=1)
    at = np.flatnonzero(count)
    total = bias + float((_shares(count[at]) * weights[at]).sum())
    return float(1 / (1 + np.exp(-total)))


def _votes_column(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return each(text)


def train(docs: DataFrame, *, fit_rows: int = FIT_ROWS, id_col: str = "doc_id", text_col: str = "text",
          seed: int = 0) -> tuple[LabelModel, np.ndarray, float]:
    """The label model over all of ``docs`` and the scorer's weights and bias from about ``fit_rows`` of them.

    At most twice ``fit_rows`` texts, chosen by a hash of their ids, come to the driver.
    """
    seen = docs.select(F.col(id_col).alias("id"), _votes_column(F.col(text_col)).alias("votes"))
    counted = seen.groupBy("votes").count().toPandas()  # at most 3 to the power of the labellers
    if counted.empty:
        return LabelModel(0.5, np.full((5, 2, 2), 0.5)), np.zeros(BUCKETS), 0.0
    patterns = np.stack(counted["votes"].to_numpy())
    model = fit_labels(patterns, counted["count"].to_numpy())
    share = min(1.0, fit_rows / counted["count"].sum())
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col)), F.lit(1 << 30)) / F.lit(1 << 30)
    texts = [r[0] for r in docs.where(place < share).select(text_col).limit(2 * fit_rows).collect()]
    goals = model.posterior(np.array([votes(t) for t in texts]).reshape(-1, patterns.shape[1]))
    bias = float(np.log(model.good / (1 - model.good)))
    return model, fit_scorer(texts, goals, bias), bias


def score_documents(docs: DataFrame, weights: np.ndarray, bias: float, *, into: str = "quality",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with the scorer's probability of a good text in the column ``into``."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array([score(t.as_py(), sent.value, bias) for t in texts], pa.float64())

    return docs.withColumn(into, each.asNondeterministic()(F.col(text_col)))  # so it runs once a row


def without_poor_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a classifier trained on them rejects."""
    _, weights, bias = train(docs)
    own = free_name(docs, "_quality")
    return score_documents(docs, weights, bias, into=own).where(F.col(own) >= THRESHOLD).drop(own)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, quality, kept`` for the whole ``documents`` table, judged by a classifier trained on it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    _, weights, bias = train(docs)
    return score_documents(docs, weights, bias).select("doc_id", "quality", (F.col("quality") >= THRESHOLD)
                                                       .alias("kept"))
