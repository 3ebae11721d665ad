"""Repeated passages: find text that several documents share, keep the first occurrence and remove the others.

A text is cut into units at sentence and line ends, where copies are cut alike whatever surrounds them.  Normalised
units are hashed and grouped over the whole corpus.  So are some windows of twelve words, chosen by their hashes alone:
they find passages that start or end inside a sentence.  What has an earlier occurrence is a repeat, and runs of
touching repeats that are long enough are removed.  Offsets always refer to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelhouse.llm.tables import table, written

#: Shorter sentences are joined to the next one of their line.
UNIT_WORDS = 5
#: Runs of repeated units of fewer words stay: set phrases are no repeated passages.
RUN_WORDS = 25
#: Of so many windows in a row, the one with the smallest hash is looked up, so chosen ones touch.  At most one word less
#: than that stays uncovered at either end of a repeated passage, and one of 50 words is always long enough.
WINDOW_WORDS, WINDOW_CHOICE = 12, 12
SLICE_ROWS = 128

_POWERS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW_WORDS)], np.uint64)
_WORD = re.compile(r"\S+")
_CUT = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")


def units_of(text: str | None, unit_words: int = UNIT_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, words, hash)`` of each unit of a text; letter case and white space do not matter."""
    text = text or ""
    start, held, words = 0, [], 0
    cuts = [(m.start(), m.end(), "\n" in m.group()) for m in _CUT.finditer(text)] + [(len(text), len(text), True)]
    at = 0
    for end, following, line_ends in cuts:
        piece = text[at:end].lower().split()
        if not held:
            start = at
        held += piece
        words = len(held)
        if held and (words >= unit_words or line_ends):
            digest = xxhash.xxh64_intdigest(" ".join(held).encode())
            yield start, end, words, digest - (1 << 64) * (digest >> 63)
            held = []
        at = following


def windows_of(text: str | None) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, word, hash)`` of the chosen windows; ``word`` is the number of the first word, from 0."""
    places = [m.span() for m in _WORD.finditer(text or "")]
    count = len(places) - WINDOW_WORDS + 1
    if count < 1:
        return
    words = np.fromiter(map(xxhash.xxh64_intdigest, text.lower().split()), np.uint64, len(places))
    hashes = sum(words[i:i + count] * power for i, power in enumerate(_POWERS))
    near = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW_CHOICE, count))
    chosen = np.unique(near.argmin(1) + np.arange(len(near)))
    for at, digest in zip(chosen.tolist(), hashes[chosen].view(np.int64).tolist()):
        yield places[at][0], places[at + WINDOW_WORDS - 1][1], at, digest


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(i, SLICE_ROWS)
            owner, found = [], []
            for row, text in enumerate(rows.column(1)):
                value, before, at = text.as_py(), len(found), 0
                for first, last, words, digest in units_of(value):
                    found.append((at, first, last, words, digest))
                    at += words
                found += ((word, first, last, WINDOW_WORDS, digest) for first, last, word, digest in windows_of(value))
                owner += [row] * (len(found) - before)
            columns = zip(*found) if found else [[]] * 5
            yield pa.record_batch([rows.column(0).take(pa.array(owner, pa.int32())),
                                   *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  names=["doc_id", "word", "first", "last", "words", "hash"])


def repeated_passages(docs: DataFrame, *, run_words: int = RUN_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages to remove: ``doc_id, start, end, words, kept_doc_id, kept_start``.

    ``start`` and ``end`` are character offsets in the original text.  The occurrence with the smallest id and offset
    is kept; ``kept_doc_id`` and ``kept_start`` say where the passage's first unit has it.  Documents without an id
    are left out.  Of rows that share an id, equal units count as one occurrence, so nothing of them is lost.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = dict(named.dtypes)["doc_id"]
    units = written(named.mapInArrow(_units, f"doc_id {kind}, word int, first int, last int, words int, hash long"),
                    "units")
    place = F.struct("doc_id", "first", "last")
    # Written, so that the join deals out both sides anew and Spark can split a very frequent unit over many tasks.
    kept = written(units.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-units")
    # In text that repeats itself at once, a window can overlap the occurrence that stays.
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("first") >= F.col("kept.last"))
    repeats = units.join(kept, "hash").where(apart).withColumn("after", F.col("word") + F.col("words"))
    # A run ends where the next repeat starts beyond all words covered so far.
    order = Window.partitionBy("doc_id").orderBy("word", F.desc("after"), "hash")
    covered = F.max("after").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (repeats.withColumn("begins", F.coalesce(F.col("word") > covered, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("first").alias("start"), F.max("last").alias("end"),
                 (F.max("after") - F.min("word")).alias("words"),
                 F.min_by("kept", F.struct("word", -F.col("after"))).alias("kept"))
            .where(F.col("words") >= run_words)
            .select("doc_id", "start", "end", "words", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.first").alias("kept_start")))


def remove_passages(docs: DataFrame, passages: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    pieces_col: str = "pieces") -> DataFrame:
    """``docs`` with the passages cut out of the text, and where the remaining pieces were.

    ``pieces_col`` lists the pieces' ``start`` and ``end`` in the original text; it replaces a column of that name.
    """
    cuts = passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    both = docs.join(cuts, F.col(id_col) == F.col("_id"), "left")
    size = F.coalesce(F.length(text_col), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int>>")
    cut = F.coalesce("_cuts", none)
    pieces = F.filter(F.zip_with(
        F.concat(F.array(F.lit(0)), cut["end"]), F.concat(cut["start"], F.array(size)),
        lambda a, b: F.struct(a.alias("start"), b.alias("end"))), lambda p: p.start < p.end)
    text = F.array_join(F.transform(
        F.col(pieces_col), lambda p: F.substring(F.col(text_col), p.start + 1, p.end - p.start)), "")
    return (both.withColumn(pieces_col, pieces)
            .withColumn(text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(text))
            .drop("_id", "_cuts"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the whole ``documents`` table that repeat an earlier occurrence."""
    return repeated_passages(table(spark, data_dir, "documents"))
