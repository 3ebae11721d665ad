"""Near-duplicates, repeated passages and lines against brute force, with odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import xxhash

from panelhouse.llm import passages, simhash
from panelhouse.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def _components(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one", "ÄB c", "äb c"]
    for _ in range(25):
        words = rng.choices(WORDS, k=300)
        texts += [" ".join(words), " ".join(words), " ".join(["X", *words[1:]]), " ".join(words[:-1])]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [_plain_fingerprint(t) for t in texts]
    assert [got[i].bits % (1 << 64) for i in range(len(texts))] == prints
    expect = _components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(texts))] == expect
    assert len(set(expect)) < len(texts)


def test_one_document_of_each_group_stays_also_among_repeated_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "other words here now"), (None, "a b c d")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]
    assert simhash.keep_one_of_each_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_texts_that_share_an_id_do_not_replace_each_other(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "other words here now"), (3, "more of this"), (3, "something else again"),
            (3, "more of this")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3], rows[4]]


def test_large_tiles_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    bits = np.unique(np.concatenate([seeds, *(seeds ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 5))]))
    expect = _components(len(bits), lambda i, j: int(bits[i] ^ bits[j]).bit_count() <= 2)
    for pairs in (simhash._large_group(bits, 2), simhash._small_groups(np.zeros(len(bits)), bits, 2)):
        links = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in pairs))}
        assert _components(len(bits), lambda i, j, links=links: (j, i) in links) == expect


def test_a_shared_block_beyond_the_tile_size_is_split_and_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    rng = random.Random(3)
    bits = sorted({rng.getrandbits(9) for _ in range(200)})
    nodes = spark.createDataFrame([(b, i) for i, b in enumerate(bits)], "bits long, node long")
    got = {r.node: r.component for r in connected_components(simhash.near_links(nodes, 1)).collect()}
    expect = _components(len(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 1)
    assert [got.get(i, i) for i in range(len(bits))] == expect


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_repeated_passages_are_found_inside_other_text(spark):
    rng = random.Random(4)

    def sentence():
        return " ".join(rng.choices(WORDS, k=9)).capitalize() + "."

    shared = " ".join(sentence() for _ in range(7))
    own = [" ".join(sentence() for _ in range(6)) for _ in range(5)]
    texts = [own[0], f"{own[1]} {shared}\n{own[2]}", f"{own[3]}\n{shared.upper()} {own[4]}", None, "", "Of. Of. Of."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(docs)
    (row,) = found.collect()
    assert (row.doc_id, row.kept_doc_id, row.words) == (2, 1, 63)
    assert texts[2][row.start:row.end] == shared.upper()
    assert texts[1][row.kept_start:].startswith(shared)
    left = {r.doc_id: r for r in passages.remove_passages(docs, found).collect()}
    assert [left[i].text for i in (0, 1, 3, 4, 5)] == [texts[i] for i in (0, 1, 3, 4, 5)]
    assert left[2].text == "".join(texts[2][p.start:p.end] for p in left[2].pieces) == f"{own[3]}\n {own[4]}"


def test_passages_inside_sentences_and_beside_edits_are_found(spark):
    rng = random.Random(8)

    def words(count):
        return " ".join(rng.choices(WORDS, k=count))

    texts = []
    for size in [50] * 30 + [80] * 10:
        shared = words(size // 2) + ". " + words(size - size // 2)
        texts += [f"{words(30)} {shared} {words(30)}.", f"{words(9)}. {words(20)} {shared} {words(40)}."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert sorted(found) == list(range(1, len(texts), 2))
    for i, row in found.items():
        assert row.kept_doc_id == i - 1
        assert texts[i][row.start:row.end] in texts[i - 1]
        assert row.words >= (50 if i < 60 else 80) - 22


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]
