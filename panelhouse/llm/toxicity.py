"""Toxicity scores by a recurrent network over characters and words.

Labelled texts first tell how much each character sequence and each word speaks for a toxic text.  A word enters the
network with what its characters and the word itself say, and the network learns from other labelled texts how such
words add up in context.  It scores overlapping windows of the whole text, and a last weighing turns the windows'
scores into the text's.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.recurrent import Network, train
from panelhouse.llm.tables import table

#: Labelled documents that the model is fitted on, about, and the words and characters of each that it sees at most.
#: Of longer texts it sees pieces spread evenly over them.
FIT_DOCS, FIT_WORDS, FIT_CHARS = 6000, 1920, 20_000
THRESHOLD = 0.3
#: Words in a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 48, 24
UNITS, STEPS = 12, 300
#: Share of the words that training shows without what the whole word and its longest sequences say.
HIDDEN = 0.3
#: Character sequences by length in bytes; a word's ends count as a character.
GRAMS = (3, 5, 7)
BITS = 18
#: A sequence needs about so many documents to speak for itself.
DOUBT = 5.0
#: Words scored at a time, a multiple of the stride; bounds a task's memory whatever the texts' lengths are.
SLICE_WORDS = 4800 * STRIDE

_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes of the words; where each word starts in their joined text; hashes of the sequences that start at each
    place and whether they lie inside a word, for each length."""
    data = np.frombuffer(b" " + b" ".join(words) + b" " * max(GRAMS), np.uint8)
    size = len(data) - max(GRAMS) + 1
    spaces = np.cumsum(data == 32)
    hashes, code = [], np.zeros(size, np.uint32)
    for k in range(max(GRAMS)):
        code = code * np.uint32(16777619) + data[k:k + size]
        if k + 1 in GRAMS:
            mixed = (code ^ code >> np.uint32(15)) * np.uint32(2654435761)
            hashes.append((mixed >> np.uint32(32 - BITS), spaces[k - 1:k - 1 + size] == spaces[:size]))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    whole = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) >> np.uint32(32 - BITS)
    return whole, np.cumsum(lengths + 1) - lengths - 1, hashes


def speaking(texts: list[list[bytes]], goals: np.ndarray) -> np.ndarray:
    """How much each hashed word (first row) and sequence (a row for each length) speaks for a toxic text.

    The values are log-odds by how many toxic and other texts have it, moved towards zero where few have it.
    """
    count = np.zeros((2, 1 + len(GRAMS), 1 << BITS), np.float32)
    for words, goal in zip(texts, goals):
        if words:
            whole, _, hashes = _buckets(list(set(words)))
            for row, found in enumerate([whole, *(code[inside] for code, inside in hashes)]):
                count[int(goal), row, np.unique(found)] += 1
    toxic = (goals.sum() + 1) / (len(goals) + 2)
    return np.log((count[1] + DOUBT * toxic) / toxic / (count[0] + DOUBT * (1 - toxic)) * (1 - toxic))


def word_inputs(words: list[bytes], said: np.ndarray) -> np.ndarray:
    """What each word says, and the strongest and the mean of what its character sequences of each length say."""
    whole, starts, hashes = _buckets(words)
    columns = [said[0, whole]]
    for row, (code, inside) in zip(said[1:], hashes):
        each = np.where(inside, row[code], 0)
        columns += [np.maximum.reduceat(each, starts),
                    np.add.reduceat(each, starts) / np.maximum(np.add.reduceat(inside, starts, dtype=np.int64), 1)]
    return np.stack(columns, 1).astype(np.float32)


def windows_of(length: int) -> list[int]:
    """Where the overlapping windows of a text of so many words start; together they cover all of it."""
    return list(range(0, max(1, length - WINDOW + STRIDE), STRIDE)) if length else []


def _sequences(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words, each window as places among them (-1 beyond the text's end), and each window's text."""
    known: dict[bytes, int] = {}
    places = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)) for words in texts]
    starts = [windows_of(len(p)) for p in places]
    joined = np.concatenate([*places, np.zeros(1, np.int32)])
    firsts = np.cumsum([0, *map(len, places)])
    owner = np.repeat(np.arange(len(texts)), list(map(len, starts)))
    at = firsts[owner] + np.array([s for each in starts for s in each], np.int64)
    steps = at[:, None] + np.arange(WINDOW)
    inside = steps < firsts[owner + 1][:, None]
    return list(known), np.where(inside, joined[np.where(inside, steps, 0)], -1), owner


def _slices(texts: Iterable[list[bytes]]) -> Iterator[tuple[list[list[bytes]], list[int]]]:
    """Texts in slices of bounded size, with the number of the text that each piece belongs to.

    A very long text is cut so that its pieces have the same windows as the whole.
    """
    pieces, of, size = [], [], 0
    for i, words in enumerate(texts):
        for start in range(0, max(1, len(words) - STRIDE), SLICE_WORDS):
            pieces.append(words[start:start + SLICE_WORDS + STRIDE])
            of.append(i)
            size += len(pieces[-1])
            if size >= SLICE_WORDS:
                yield pieces, of
                pieces, of, size = [], [], 0
    if pieces:
        yield pieces, of


def _summary(scores: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text its windows' highest and mean score, the share of toxic windows, and one; zeros without words."""
    out = np.zeros((texts, 4))
    have, first, count = np.unique(owner, return_index=True, return_counts=True)
    if len(have):
        out[have, 0] = np.maximum.reduceat(scores, first)
        out[have, 1] = np.add.reduceat(scores, first) / count
        out[have, 3] = 1
        out[have, 2] = np.add.reduceat(1 / (1 + np.exp(-scores)), first) / count
    return out


@dataclass
class Model:
    said: np.ndarray
    network: Network
    weighing: np.ndarray
    share: float  # of toxic texts

    def summaries(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        scores, owners, last = [np.zeros(0, np.float32)], [np.zeros(0, np.int64)], -1
        for pieces, of in _slices(texts):
            words, at, owner = _sequences(pieces)
            last = of[-1]
            if words:
                scores.append(self.network.scores(word_inputs(words, self.said), at))
                owners.append(np.array(of)[owner])
        return _summary(np.concatenate(scores), np.concatenate(owners), last + 1)

    def scores(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        """The probability of a toxic text for each list of words; for an empty one the share of toxic texts."""
        found = self.summaries(texts)
        return np.where(found[:, 3] > 0, 1 / (1 + np.exp(-found @ self.weighing)), self.share)


def _weighing(summaries: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    weights = np.zeros(summaries.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-summaries @ weights))
        slope = summaries.T @ (goals - chance) - 0.1 * weights
        bend = (summaries * (chance * (1 - chance))[:, None]).T @ summaries + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def fit(texts: list[list[bytes]], goals: np.ndarray, *, steps: int = STEPS, seed: int = 0) -> Model:
    """Learn from texts as lists of words and whether each is toxic (1 or 0)."""
    # What sequences say is judged on other texts than those it was counted in.
    part = np.random.default_rng(seed).permutation(len(texts)) % 2 == 0
    first, second = ([t for t, p in zip(texts, part) if p == half] for half in (True, False))
    said = speaking(first, goals[part])
    words, at, owner = _sequences(second)
    network = Network.new(1 + 2 * len(GRAMS), UNITS, seed)
    if words:
        # Some words are shown as if only their short sequences were known, so that the network heeds those too.
        inputs = word_inputs(words, said)
        unseen = inputs.copy()
        unseen[:, [0, -2, -1]] = 0
        hide = (at >= 0) & (np.random.default_rng(seed).random(at.shape) < HIDDEN)
        train(network, np.concatenate([inputs, unseen]), at + hide * len(words), goals[~part][owner], steps=steps,
              seed=seed)
    share = float((goals.sum() + 0.1) / (len(goals) + 1))
    model = Model(said, network, np.array([0, 0, 0, np.log(share / (1 - share))]), share)
    if len(set(goals[~part])) == 2:
        model.weighing = _weighing(model.summaries(second), goals[~part])
    return model


def excerpt(text: str | None) -> str:
    """The words of a text, or evenly spread windows of a longer one."""
    words = terms_of(text)
    if len(words) > FIT_WORDS:
        pieces = FIT_WORDS // WINDOW
        starts = [i * (len(words) - WINDOW) // (pieces - 1) for i in range(pieces)]
        words = [w for s in starts for w in words[s:s + WINDOW]]
    return b" ".join(words).decode(errors="replace")[:FIT_CHARS]


def fit_labelled(docs: DataFrame, labels: DataFrame, *, fit_docs: int = FIT_DOCS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", seed: int = 0) -> Model:
    """A model fitted on about ``fit_docs`` of the ``docs`` that ``labels`` (1 or 0 by ``id_col``) speak of.

    The sample is chosen by a hash of the ids.  Null labels and ids are left out.  Without labels of both classes every
    text gets the same score, about the share of toxic labels (0.1 if there are no labels).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("goal")).dropna()
    share = min(1.0, fit_docs / max(1, known.count()))
    place = F.pmod(F.xxhash64(F.lit(seed), F.lit("fit"), "id"), F.lit(1 << 30)) / F.lit(1 << 30)

    @F.arrow_udf("string")
    def short(texts: pa.Array) -> pa.Array:
        return pa.array([excerpt(t.as_py()) for t in texts], pa.string())

    chosen = known.where(place < share).limit(2 * fit_docs)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("id", short("text").alias("text"), "goal").limit(2 * fit_docs).collect())
    rows.sort()
    return fit([r.text.encode().split(b" ") if r.text else [] for r in rows], np.array([r.goal for r in rows], float),
               seed=seed)


def toxicity(text: Column, model: Model, spark: SparkSession) -> Column:
    """The probability that each whole text is toxic; null and empty texts get the share of toxic texts."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(terms_of(t.as_py()) for t in texts), pa.float64())

    return each.asNondeterministic()(text)  # so it runs once a row


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for the whole ``documents`` table.

    A quarter of the documents, chosen by a checksum of their ids, is held out: their labels are never learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_labelled(docs, table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("score")).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
