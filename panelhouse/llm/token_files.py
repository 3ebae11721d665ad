"""Token files: documents as Parquet rows of token ids, with selective reads of tokens and metadata.

A token file row holds ``doc_id``, ``n_tokens``, ``ids`` and its place (``part``, ``part_start``).  Ids are dictionary
or delta encoded; row groups and pages are small enough for a reader to fetch one range of documents through the
page indexes, and metadata reads never touch the ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelhouse.llm.tables import new_folder, table

#: Documents encoded at a time; bounds a task's memory whatever Spark's batch size is.
SLICE_ROWS = 256
#: Words whose ids a worker remembers (about 150 MB); the memory starts anew beyond it.
REMEMBERED_WORDS = 700_000

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


class Encoder:
    """Encodes texts with a ``tokenizers`` file; the ids of a text are little-endian 32-bit bytes.

    A byte-level tokenizer never merges across the start of a space that follows a non-space.  Such texts are cut
    there, and each distinct word is encoded once.  Texts with other white space before a space, or with the string of
    a special token, and all texts of other tokenizers, are encoded whole.
    """

    _UNEVEN = re.compile(r"\s(?: |\Z)")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        spec = json.loads(self.tokenizer.to_str())
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and not spec.get("normalizer"))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        size = self.tokenizer.get_vocab_size()
        self.starts_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        #: Each word's number, given when it is first looked up, and the ids by number.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids: list[bytes] = []

    def _learn(self) -> None:
        """Encode the words that have got a number but no ids yet."""
        words = list(islice(reversed(self.numbers), len(self.numbers) - len(self.ids)))[::-1]
        for i in range(0, len(words), 4096):
            ids = np.frombuffer(self._whole([" " + " ".join(words[i:i + 4096])])[0], "<u4")
            cuts = (np.flatnonzero(self.starts_word[ids]) * 4).tolist() + [4 * len(ids)]
            data = ids.tobytes()
            self.ids += [data[a:b] for a, b in zip(cuts, cuts[1:])]
        if len(self.ids) != len(self.numbers):
            raise ValueError("the tokenizer joins words across a space")

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        even = [i for i, t in enumerate(texts)
                if self.by_word and not self._UNEVEN.search(t) and not any(s in t for s in self.special)]
        rest = sorted(set(range(len(texts))) - set(even))
        for i, ids in zip(rest, self._whole([texts[i] for i in rest])):
            out[i] = ids
        if len(self.ids) > REMEMBERED_WORDS:
            self._forget()
        firsts, numbers = [], []
        for i in even:
            first, *words = texts[i].split(" ")
            firsts.append(first)
            numbers.append(list(map(self.numbers.__getitem__, words)))
        self._learn()
        for i, first, words in zip(even, self._whole(firsts), numbers):
            out[i] = first + b"".join(map(self.ids.__getitem__, words))
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return Encoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write token files to ``path`` in ascending id order.

    Null ids come first; rows that share an id stay separate rows in any order among themselves.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(i, SLICE_ROWS)
                ids = [x + end for x in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
                ends = np.cumsum([len(x) // 4 for x in ids])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.record_batch([
                    rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(at + starts),
                    pa.array(ends - starts),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                ], names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                at += int(ends[-1])

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).orderBy("doc_id")
    kind = dict(ordered.dtypes)["doc_id"]
    (ordered.mapInArrow(encode, f"doc_id {kind}, part int, part_start long, n_tokens long, ids array<int>")
     .write.options(**WRITE_OPTIONS).parquet(path))


@F.arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of each list's ids as little-endian 32-bit integers."""
    offsets = ids.offsets.to_pylist()
    data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])], pa.int64())


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's tokens lie: ``doc_id, start, n_tokens, ids_crc32``, from the files at ``path``.

    ``start`` counts the ids of all documents before this one.  Only the files' totals are summed in order.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return (files.withColumn("ids_crc32", _crc32("ids")).join(bases, "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the shared checkpoint folder and return their index."""
    spark = docs.sparkSession
    path = new_folder(spark, "tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_index(spark, path)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back as each document's place, length and checksum."""
    return encode_documents(table(spark, data_dir, "documents"))
