"""Decontamination, rules, token counts, token files, classifier, mixing and archives on small and odd rows."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelhouse.llm import (compression, decontaminate, fixity, mixing, tables, token_files, warc, weak_labels,
                            word_pieces)

ODD = [None, "", "   ", "a", "Ünïcode wörds 漢字 😀", "two  spaces \n and\tlines \n", "x" * 5000, "<|endoftext|> it's"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _brute_hits(text, items):
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        for k in range(max(1, len(w) - 9) if w else 0):
            window = w[k:k + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pattern_chars", [10**6, 60])
def test_benchmark_hits_equal_a_search_for_every_window(spark, pattern_chars):
    rng = random.Random(1)
    words = ["ab", "cd", "é", "x1"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([3, 10, 12, 0, 14])] + [(9, None), (1, "ab!")]
    texts = ODD + [", ".join(rng.choices(words, k=60)).upper() for _ in range(20)] + [f"(( {items[4][1]} )) tail"]
    found = decontaminate.find_benchmark(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                         pattern_chars=pattern_chars).orderBy("doc_id").collect()
    assert [(r.found.n_words, r.found.n_hit, r.found.items) for r in found] == [_brute_hits(t, items) for t in texts]
    last = found[-1].found.spans[0]
    assert items[4][1] in texts[-1][last.start:last.end]


def test_rules_count_and_judge_odd_texts(spark):
    rng = random.Random(2)
    good = " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400))
    texts = [*ODD, "a b c a b c\n#x\n\na b c a b c", good, "spam " * 3000]
    rows = compression.apply_rules(_docs(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(grams) < 500 else None
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert hit is None or row.n_repeat_words == len(hit)
    assert [r.kept for r in rows] == [False] * 9 + [True, False]


def test_noise_is_rejected_at_each_length_and_inside_long_texts(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices("etaoinshrdlu", range(12, 0, -1), k=rng.randint(2, 9))) for _ in range(300)]

    def noise(size):  # random bytes in base64, made up for this test
        coded = base64.b64encode(rng.randbytes(size)).decode()
        return "\n".join(coded[i:i + 12] for i in range(0, len(coded), 12))[:size]

    def prose(size):
        return " ".join(rng.choices(names, k=size))[:size]

    sizes = [900, 2000, 4096, 20_000, 200_000]
    mixed = prose(12_000) + "\n" + noise(6000) + "\n" + prose(2000)
    texts = [*map(noise, sizes), mixed, *map(prose, sizes), prose(4096 * 2 + 5)]
    rows = compression.apply_rules(_docs(spark, texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [False] * 6 + [True] * 6


def test_limits_from_half_of_the_labels_judge_the_other_half(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = tables.table(spark, folder, "labels").withColumn("half", F.crc32(F.col("doc_id").cast("string")) % 2)
    docs = tables.table(spark, folder, "documents").join(labels.select("doc_id"), "doc_id", "left_semi")
    rows = (compression.apply_rules(docs, labels.where("half = 0 and quality = 1")).join(labels, "doc_id")
            .where("half = 1 and not base_failed").select("quality", "kept").collect())
    good, bad = ([r.kept for r in rows if r.quality == x] for x in (1, 0))
    assert sum(good) / len(good) > 0.99
    assert sum(bad) / len(bad) < 0.7
    # Without texts known to be good, or with too few, only the fixed bands count.
    few = labels.where("quality = 1").limit(20)
    for known in (few, few.limit(0)):
        one, two = compression.apply_rules(docs, known), compression.apply_rules(docs)
        assert one.exceptAll(two).isEmpty() and one.count() == two.count()


def test_piece_counts_equal_greedy_matching(spark):
    pieces = [b" ", b"a", b"b", b" ab", b"abc", b"bca", b" abca", b"c", b"cab"]
    counter = word_pieces.PieceCounter(pieces)
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("abcz", [5, 5, 5, 1], k=rng.randint(1, 12))).encode()
        rest, count = b" " + word, 0
        while rest:
            piece = max((p for p in pieces if rest.startswith(p)), key=len, default=None)
            count, rest = (count + 1, rest[len(piece):]) if piece else (1, b"")
            if not piece:
                break
        assert counter.count(word) == count, word
    rows = word_pieces.count_tokens(_docs(spark, ODD), _tokenizer("byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [len((t or "").encode().split()) for t in ODD]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    file = _tokenizer("byte_bpe_50k.json")
    texts = [*ODD, "Plain words, it's 12 o'clock.\nNext line", " starts", "ends ", "a\n b", "a   b"]
    path = tables.new_folder(spark, "tokens")
    token_files.write_token_files(_docs(spark, texts).repartition(5), path, file)
    rows = token_files.read_token_index(spark, path).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(file), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(data)), text
        start += len(ids)


def test_classifier_agrees_with_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = tables.table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = weak_labels.document_quality(spark, folder).join(labels, "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.label == x] for x in (1, 0))
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.2
    assert weak_labels.without_poor_texts(_docs(spark, [])).count() == 0


def test_mix_reaches_the_rates_and_repeats_itself(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('x', 10) as text", "if(id % 4 = 0, null, 'b') as source",
                                        "1 as _extra")
    rates = spark.createDataFrame([(None, 20.0), ("b", 0.5)], "source string, rate double")
    mixed = mixing.mix_sources(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts[None] - 20000) < 800 and abs(counts["b"] - 1500) < 200
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert mixed.exceptAll(mixing.mix_sources(docs, rates)).count() == 0
    sizes = mixing.source_sizes(docs)
    got = {r.source: r.rate for r in mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, 0.0)).collect()}
    assert got == pytest.approx({None: 2.0, "b": 2 / 3})


def test_stages_leave_columns_with_any_name_as_they_are(spark, data_root):
    _tokenizer("byte_bpe_50k.json")
    folder = str(data_root / "odd")
    names = ["copy", "_mix", "_quality", "_bits", "_benchmark_hits", "_source", "_terms"]
    docs = tables.table(spark, folder, "documents").limit(150)
    docs = docs.union(docs.limit(3)).select("*", *(F.col("doc_id").alias(n) for n in names))  # some ids repeat
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.written(stage(spark, docs, folder), name)
        assert all(docs.where(~F.col(n).eqNullSafe(F.col("doc_id"))).isEmpty() for n in names), name
    assert docs.count() > 0


def test_archive_round_trip_and_audit(spark):
    pages = [(i, f"http://h/{i}", t) for i, t in enumerate([None, "", "é\r\n\r\nWARC/1.0", *["body " * 500] * 300])]
    kinds = "page_id long, url string, html string"
    first, second = (tables.new_folder(spark, "warc") for _ in range(2))
    warc.write_warc(spark.createDataFrame(pages, kinds).coalesce(1), first)
    pages[7] = (7, pages[7][1], "Body " + "body " * 499)
    warc.write_warc(spark.createDataFrame(pages, kinds).coalesce(1), second)
    one, two = (warc.read_records(spark, p) for p in (first, second))
    assert sorted(r.record_id for r in one.collect()) == sorted(f"<urn:page:{i}>" for i in range(len(pages)))
    (row,) = fixity.compare_replicas(one, two).collect()
    assert (row.record_id, row.status) == ("<urn:page:7>", "changed")
    assert fixity.compare_replicas(one, one).count() == 0
    gone = fixity.compare_replicas(one, two.where("record_id <> '<urn:page:9>'")).collect()
    assert {(r.record_id, r.status) for r in gone} == {("<urn:page:7>", "changed"), ("<urn:page:9>", "missing")}


def test_each_damaged_stored_byte_is_one_changed_record():
    records = [f"WARC/1.0\r\nWARC-Record-ID: <r{i}>\r\nContent-Length: 9\r\n\r\nbody {i:04}\r\n\r\n".encode()
               for i in range(3)]
    packed = [warc.pack(r) for r in records]
    whole = list(warc.stored_records(b"".join(packed)))
    assert [r[2] for r in whole] == ["<r0>", "<r1>", "<r2>"]
    assert [r[:3] for r in warc.stored_records(warc.pack(b"".join(records)))] == [r[:3] for r in whole]
    for hit in range(3):
        for at in range(len(packed[hit])):
            bad = bytearray(packed[hit])
            bad[at] ^= 0x41  # damage made up for this test
            rows = list(warc.stored_records(b"".join([*packed[:hit], bytes(bad), *packed[hit + 1:]])))
            assert [i for i in range(3) if rows[i] != whole[i]] == [hit], (hit, at)
            assert [r[0] for r in rows] == [r[0] for r in whole], (hit, at)


def test_pipeline_keeps_the_columns_until_the_token_files(spark, data_root):
    _tokenizer("byte_bpe_50k.json")
    folder = str(data_root / "odd")
    docs = tables.table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.written(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert name == "mix" or 0 < docs.count() < before
        before = docs.count()
    assert corpus_pipeline.encode(spark, docs, folder).count() == before
