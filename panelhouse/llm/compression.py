"""Quality rules by compression: repetitive text compresses too well, noise hardly at all.

The zstandard ratio (compressed over raw bytes) of a whole text and of its fixed chunks must lie inside a band that
depends on the length, as short pieces compress less.  Counts of words, symbols and repeats come with it.

The fixed bands suit any prose.  How far good text compresses differs between corpora, though, so labelled texts can
raise the lower limits for the corpus that they come from.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.tables import table, written

CHUNK_BYTES = 4096
#: Up to so many bytes, the lowest and highest ratio of a good text; shorter pieces come first.  The highest ones lie
#: between those of prose and of random base64 text of that length.
BANDS = (
    (128, 0.45, 1.01),
    (256, 0.45, 0.90),
    (512, 0.42, 0.82),
    (1024, 0.38, 0.74),
    (2048, 0.35, 0.67),
    (4096, 0.32, 0.63),
    (float("inf"), 0.25, 0.60),
)
#: A text fails if more than this share of its chunks lies outside the bands.
BAD_CHUNKS = 0.1
#: A limit from labelled texts leaves out this share of the good ones, and lies this much below the others.  It needs so
#: many good texts of about the same length.
GOOD_BELOW, SLACK, LEAST_GOOD = 0.005, 0.02, 50
MIN_WORDS = 50
MAX_REPEAT_PCT = 50

_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_FIELDS = [("n_bytes", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
           ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("ratio", pa.float64()),
           ("bad_chunks", pa.float64()), ("in_band", pa.bool_())]


def in_band(size: int, packed: int) -> bool:
    """Whether ``packed`` compressed bytes are normal for ``size`` raw ones."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low * size <= packed <= high * size


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more, the first included."""
    grams = list(zip(words, words[1:], words[2:]))
    if len(set(grams)) == len(grams):
        return 0
    count = Counter(grams)
    hit = np.zeros(len(words), bool)
    at = np.flatnonzero(np.fromiter((count[g] > 1 for g in grams), bool, len(grams)))
    for i in range(3):
        hit[at + i] = True
    return int(hit.sum())


def measure(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The counts and compression of one text; an empty text is inside the bands."""
    data = (text or "").encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, _SPACE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    packed = len(packer.compress(data)) if data else 0
    # A short rest says little by itself, so it belongs to the chunk before it.
    starts = range(0, max(1, len(data) - CHUNK_BYTES // 2 + 1), CHUNK_BYTES)
    chunks = [data[i:j] for i, j in zip(starts, [*starts[1:], len(data)])]
    bad = 0 if len(chunks) < 2 else sum(not in_band(len(c), len(packer.compress(c))) for c in chunks) / len(chunks)
    return (len(data), len(words), len(text or "") - spaces, len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), packed / len(data) if data else 0.0, float(bad),
            not data or in_band(len(data), packed) and bad <= BAD_CHUNKS)


def measures(text: Column) -> Column:
    """A struct of :func:`measure`'s values for each text."""

    @F.arrow_udf("struct<n_bytes: long, n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
                 "ratio: double, bad_chunks: double, in_band: boolean>")
    def each(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        rows = [measure(t.as_py(), packer) for t in texts]
        columns = zip(*rows) if rows else [[]] * len(_FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, _FIELDS)],
                                          [n for n, _ in _FIELDS])

    return each.asNondeterministic()(text)  # so it runs once a row


def lowest_ratios(rules: DataFrame, good: DataFrame) -> DataFrame:
    """``doubling, lowest``: for each doubling of length, the ratio that hardly any good text stays below.

    ``good`` holds the ``doc_id`` of texts known to be good; those that fail the other rules do not count.
    """
    known = rules.where("not base_failed").join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    limit = F.percentile_approx("ratio", GOOD_BELOW, 10_000) * (1 - SLACK)
    return (known.groupBy("doubling").agg(limit.alias("lowest"), F.count("*").alias("texts"))
            .where(F.col("texts") >= LEAST_GOOD).drop("texts"))


def apply_rules(docs: DataFrame, good: DataFrame | None = None, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row for each document: the counts, the compression ratio and whether it is ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with over half their words in repeated windows; they are
    never kept.  The others are kept if their compression lies inside the bands.  A null text has no words.

    With ``good`` (see :func:`lowest_ratios`) a text must also not compress further than good texts of its length do;
    lengths of which too few good texts are known have the fixed limits alone.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & F.col("in_band")
    if good is not None:
        rows = written(rows.withColumn("doubling", F.length(F.bin("n_bytes"))), "rules")
        rows = rows.join(F.broadcast(lowest_ratios(rows, good)), "doubling", "left")  # at most 64 rows
        kept &= F.col("ratio") >= F.coalesce("lowest", F.lit(0.0))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       kept.alias("kept"), "ratio", "bad_chunks")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression and repetition rules over the whole ``documents`` table, with limits from its texts labelled good."""
    return apply_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where("quality = 1"))
