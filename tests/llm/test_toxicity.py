"""The recurrent network's slopes, its windows, and scores on labels that it never saw."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelhouse.llm import toxicity
from panelhouse.llm.recurrent import Network
from panelhouse.llm.tables import table


def test_slopes_equal_small_changes_of_the_loss():
    network, rng = Network.new(4, 3, 0), np.random.default_rng(1)
    for name, part in vars(network).items():
        setattr(network, name, part.astype(float))
    inputs, at, goals = rng.standard_normal((20, 4)), rng.integers(0, 20, (5, 6)), np.array([0, 1, 1, 0, 1])
    at[0, 3:] = at[2, 1:] = -1
    _, slopes = network.slopes(inputs, at, goals)
    for part, slope in zip(network.parts(), slopes):
        flat = part.reshape(-1)
        for i in range(len(flat)):
            old, losses = flat[i], []
            for step in (0.01, -0.01):
                flat[i] = old + step
                losses.append(network.slopes(inputs, at, goals)[0])
            flat[i] = old
            assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope.reshape(-1)[i], abs=1e-4)


def test_padding_does_not_change_a_score():
    network, rng = Network.new(4, 3, 0), np.random.default_rng(1)
    inputs, at = rng.standard_normal((9, 4)).astype(np.float32), np.arange(8).reshape(2, 4)
    padded = np.concatenate([at, np.full((2, 5), -1)], 1)
    assert network.scores(inputs, padded) == pytest.approx(network.scores(inputs, at), abs=1e-5)


@pytest.mark.parametrize("length", [1, 24, 47, 48, 49, 72, 73, 240, 241, 264, 265, 300, 1001])
def test_windows_cover_every_word_and_long_texts_have_the_same_ones_in_pieces(monkeypatch, length):
    starts = toxicity.windows_of(length)
    assert {i for s in starts for i in range(s, min(length, s + toxicity.WINDOW))} == set(range(length))
    words = [b"%d" % i for i in range(length)]
    monkeypatch.setattr(toxicity, "SLICE_WORDS", 240)
    found = []
    for pieces, _ in toxicity._slices([words]):
        known, at, _ = toxicity._sequences(pieces)
        found += [[known[i] for i in row if i >= 0] for row in at]
    assert found == [words[s:s + toxicity.WINDOW] for s in starts]


def test_insults_are_found_in_made_up_texts(spark):
    rng = random.Random(8)

    def ending():
        return "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))

    words = [ending() for _ in range(500)]

    def text(toxic, size=120):  # insults are "blorg" with some ending, made up for this test
        return " ".join("blorg" + ending() if toxic and rng.random() < 0.05 else rng.choice(words) for _ in range(size))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(600, "no label", None), (None, "no id", 1)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_labelled(made.drop("toxic").withColumn("goal", F.lit("kept")), made.drop("text"))
    # Insults that were never seen; odd texts; one insulting passage in a long text.
    texts = [text(False), "Blorgetta! " + text(False, 20), None, "", " \n", "é" * 70_000,
             f"{text(False, 300)} {text(True, 100)} {text(False, 300)}"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.s for r in asked.withColumn("s", toxicity.toxicity(F.col("text"), model, spark)).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[1] > 0.5 > 0.2 > scores[0] and scores[6] > 0.5
    assert scores[2] == scores[3] == scores[4] < 0.3
    none = toxicity.fit_labelled(made, made.where("toxic = 2"))
    assert none.scores([[b"a"], []]).tolist() == pytest.approx([0.1] * 2)


def test_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = (toxicity.document_toxicity(spark, folder).join(table(spark, folder, "labels"), "doc_id")
            .where("held_out").select("toxic", "predicted").collect())
    toxic, clean = ([r.predicted for r in rows if r.toxic == x] for x in (1, 0))
    assert sum(toxic) / len(toxic) > 0.85
    assert sum(clean) / len(clean) < 0.03
