"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelhouse.llm import lexical_search
from panelhouse.llm.ball_tree import BallTree, Best, Sparse

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(docs, queries, top):
    docs = [(i, _terms(t)) for i, t in docs]
    count, length = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held = Counter(w for _, c in docs for w in c)
    out = []
    for key, text in set(queries):
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * count // length if c else 0
            score = sum(k * math.floor(1000 * math.log((2 * count + 2) / (2 * held[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, k in _terms(text).items() if w in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i, i))
        out += [(key, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("block_terms, tree_rows", [(20_000, 1 << 13), (12, 50)])
def test_ranking_equals_scoring_all_documents(spark, block_terms, tree_rows):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "x1", "UPPER", "upper"]
    texts = [" ".join(rng.choices(words, range(44, 0, -1), k=rng.randint(0, 30))) for _ in range(400)]
    # Null, empty and very long texts, copies that tie, a repeated id and null ids.
    docs = [*enumerate(texts), (7, texts[9]), (None, texts[9]), (None, "w1, w2"), (900, None), (901, ""), (902, " .-"),
            (903, "w3 " * 50_000), *((i, texts[11]) for i in range(1000, 1060))]
    queries = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([0, 1, 3, 8, 30, 60])]
    queries += [(7, None), (8, "unknown"), (None, "w1 W1 w1"), (2, queries[2][1]), (2, "w5 w6"), (9, texts[11])]
    found = lexical_search.search_documents(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, id string, rank int").repartition(3),
        spark.createDataFrame([(*q, 2) for q in queries], "item_id long, text string, score int"),
        top=7, block_terms=block_terms, tree_rows=tree_rows)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == _ranked(docs, queries, 7)


def test_empty_tables_give_an_empty_result(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    for docs, queries in ((none, one), (one, none), (none, none)):
        assert lexical_search.search_documents(docs, queries).count() == 0


def test_tree_skips_rows_and_still_finds_the_best():
    rng = np.random.default_rng(6)
    groups = [rng.choice(2000, 12, replace=False) for _ in range(40)]  # rows of one group share their columns
    rows = [np.unique(rng.choice(groups[i % 40], 9)) for i in range(4000)]
    starts = np.cumsum([0, *map(len, rows)])
    vectors = Sparse(starts, np.concatenate(rows), rng.integers(1, 10**6, starts[-1]))
    ids = rng.permutation(4000)
    tree = BallTree(vectors, ids, 2000)
    scored = 0
    for group in groups:
        query = np.zeros(2000, np.int64)
        query[group[:6]] = rng.integers(1, 4, 6)
        best = Best(20)
        scored += tree.search(group[:6], query[group[:6]], best)
        scores = vectors.dot(query)
        order = np.lexsort((ids, -scores))[:20]
        assert best.scores.tolist() == scores[order].tolist() and best.ids.tolist() == ids[order].tolist()
    assert scored < 0.5 * 40 * 4000
