"""From raw documents to token files: five stages over a table of documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but the last return the columns of
``documents``.  :func:`run` writes each stage's result as a table in the shared checkpoint folder, so that a lost
executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelhouse.llm.decontaminate import without_benchmark
from panelhouse.llm.mixing import tempered_mix
from panelhouse.llm.simhash import keep_one_of_each_group
from panelhouse.llm.tables import free_name, table, written
from panelhouse.llm.token_files import encode_documents
from panelhouse.llm.weak_labels import without_poor_texts


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return without_poor_texts(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold passages of the benchmark."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights, in random order."""
    copy = free_name(docs, "copy")
    return tempered_mix(docs, copy_col=copy).drop(copy)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_copy),
    ("benchmark", keep_clear_of_benchmark),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; null texts count as empty and are rejected."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
