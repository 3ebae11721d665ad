"""Benchmark decontamination: find runs of test questions and answers in documents.

Every window of ten consecutive words of a benchmark item becomes a pattern of one Aho-Corasick automaton, which
reads each normalised text once.  Hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.tables import free_name, table, written

WINDOW_WORDS = 10
#: Characters of patterns that one automaton holds at most (about 400 MB in a worker).  A larger benchmark is worked
#: off in parts, one reading of the documents for each.
PATTERN_CHARS = 8_000_000

#: ASCII letters and digits and everything beyond ASCII make up words; A to Z are lower-cased.
_WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))

SCAN = ("n_words long, n_hit long, items array<string>, word_runs array<struct<first: int, last: int>>, "
        "spans array<struct<start: int, end: int>>")
_RUNS, _SPANS = (pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())])) for a, b in (("first", "last"),
                                                                                       ("start", "end")))


def _normal_words(text: str | None) -> list[str]:
    # Latin-1 makes each byte one character, so that a text beyond ASCII costs no more than another.
    return (text or "").encode().translate(_NORMAL).decode("latin-1").split(" ")


def words_of(text: str | None) -> list[str]:
    return [w for w in _normal_words(text) if w]


def windows(text: str | None, words: int = WINDOW_WORDS) -> set[str]:
    """The patterns of one item: windows of consecutive words, or all words of a shorter item."""
    w = words_of(text)
    return {f" {' '.join(w[i:i + words])} " for i in range(max(1, len(w) - words + 1))} if w else set()


@lru_cache(maxsize=1)
def _automaton(patterns: tuple[tuple[str, tuple[str, ...]], ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for pattern, items in patterns:
        found.add_word(pattern, (pattern.count(" ") - 1, items))
    found.make_automaton()
    return found


def scan(text: str | None, automaton, items: set[str], runs: list[tuple[int, int]]) -> tuple:
    """One text against one automaton; ``items`` and ``runs`` are what earlier parts of the benchmark have hit."""
    words = words_of(text)
    line = f" {' '.join(words)} "
    hits = list(automaton.iter(line)) if words and len(automaton) else []
    if not hits and not runs:
        return len(words), 0, [], [], []
    hit = np.zeros(len(words) + 1, np.int64)
    if hits:
        ends = np.searchsorted(np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32),
                               [end for end, _ in hits])
        np.add.at(hit, ends, -1)
        np.add.at(hit, ends - [n for _, (n, _) in hits], 1)
    for first, last in runs:
        hit[first] += 1
        hit[last + 1] -= 1
    covered = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]])))
    runs = [(int(a), int(b) - 1) for a, b in covered.reshape(-1, 2)]
    places = [m.span() for m in _WORD.finditer(text)]
    items = items.union(*(found for _, (_, found) in hits))
    return (len(words), sum(b - a + 1 for a, b in runs), sorted(items), runs,
            [(places[a][0], places[b][1]) for a, b in runs])


def _parts(benchmark: DataFrame, words: int, limit: int) -> Iterator[tuple]:
    """The benchmark's patterns with the items they come from, in parts of bounded size."""
    part: dict[str, set[str]] = {}
    size = 0
    for item, text in benchmark.toLocalIterator():
        for pattern in windows(text, words):
            size += len(pattern) * (pattern not in part)
            part.setdefault(pattern, set()).add("null" if item is None else item)
        if size > limit:
            yield tuple((p, tuple(i)) for p, i in part.items())
            part, size = {}, 0
    yield tuple((p, tuple(i)) for p, i in part.items())


def _scanner(sent: Broadcast):
    """A column function of a text and its earlier hits that scans with the patterns in ``sent``."""

    @F.arrow_udf(f"struct<{SCAN}>")
    def each(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = _automaton(sent.value)
        rows = []
        for text, old in zip(texts, before):
            old = old.as_py() or {}
            rows.append(scan(text.as_py(), automaton, set(old.get("items") or ()),
                             [(r["first"], r["last"]) for r in old.get("word_runs") or ()]))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), _RUNS, _SPANS]
        fields = ["n_words", "n_hit", "items", "word_runs", "spans"]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], fields)

    return each.asNondeterministic()  # so it runs once a row


def find_benchmark(docs: DataFrame, benchmark: DataFrame, *, into: str = "found", words: int = WINDOW_WORDS,
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                   pattern_chars: int = PATTERN_CHARS) -> DataFrame:
    """``docs`` with a struct column ``into`` that says which benchmark items occur and where.

    Its fields: ``n_words`` of the text, ``n_hit`` words inside any occurrence, ``items`` (sorted distinct ids as
    text), ``word_runs`` (first and last word of each hit run) and ``spans`` (character offsets of the runs in the
    original text).  A null or empty text has no words; items without words are never found; items that repeat an id
    count once.
    """
    spark = docs.sparkSession
    first = True
    items = benchmark.select(F.col(item_id_col).cast("string"), F.col(item_text_col))
    for patterns in _parts(items, words, pattern_chars):
        each = _scanner(spark.sparkContext.broadcast(patterns))
        if not first:
            docs = written(docs, "scanned")
        before = F.lit(None).cast(f"struct<{SCAN}>") if first else F.col(into)
        docs = docs.withColumn(into, each(F.col(text_col), before))
        first = False
    return docs


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item; the columns stay as they are."""
    own = free_name(docs, "_benchmark_hits")
    return find_benchmark(docs, benchmark, into=own).where(F.col(f"{own}.n_hit") == 0).drop(own)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits in the whole ``documents`` table, with a digest of the items found in each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")
