"""Ranked lexical search: the documents that match each query best by weighted shared terms.

Rare terms weigh more, and repeats of a term in a long text count for less (BM25 in whole numbers).  One pass turns
documents into sparse vectors over the queries' terms.  Each task then builds ball trees over its vectors and searches
them for every query, carrying the best documents found so far from tree to tree, and the tasks' best are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelhouse.llm.ball_tree import BallTree, Best, Sparse
from panelhouse.llm.tables import table, written

TOP = 20
#: Different terms, and queries, that one search works on at most; more queries are searched in blocks.  They bound
#: the broadcast query terms (a few MB) and a tree's nodes (at most 250 MB).
BLOCK_TERMS, BLOCK_QUERIES = 20_000, 5_000
#: Documents in one tree.
TREE_ROWS = 1 << 13

#: ASCII letters and digits and everything beyond ASCII make up terms; A to Z are lower-cased.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))
_LAST_ID = (1 << 63) - 1
_VECTOR = "struct<n: long, terms: array<struct<term: int, tf: long>>>"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def query_blocks(queries: Iterator[tuple], most_terms: int, most_queries: int) -> Iterator[list[tuple]]:
    """Queries as ``(id, term counts)`` in blocks of bounded size; those without terms are left out."""
    block, seen = [], set()
    for key, text in queries:
        counts = Counter(terms_of(text))
        if block and (len(seen | counts.keys()) > most_terms or len(block) == most_queries):
            yield block
            block, seen = [], set()
        if counts:
            block.append((key, counts))
            seen |= counts.keys()
    if block:
        yield block


def _vectors(docs: DataFrame, columns: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, the text's number of terms ``n`` and the frequencies of the terms in ``columns``."""
    sent = docs.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf(_VECTOR)
    def each(texts: pa.Array) -> pa.Array:
        known, sizes, ends, at, tf = sent.value, [], [0], [], []
        for text in texts:
            terms = terms_of(text.as_py())
            found = Counter(map(known.get, terms))
            found.pop(None, None)
            sizes.append(len(terms))
            at.extend(found.keys())
            tf.extend(found.values())
            ends.append(len(at))
        pairs = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(tf, pa.int64())], ["term", "tf"])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["n", "terms"])

    vector = each.asNondeterministic()(F.col(text_col))  # so it runs once a row
    return docs.select(F.col(id_col).cast("long").alias("id"), vector.alias("v")).select("id", "v.*")


def _term_weights(vectors: DataFrame, documents: int, width: int) -> np.ndarray:
    """The weight of each query term by how many documents hold it."""
    held = np.zeros(width, np.int64)
    for term, count in vectors.select(F.explode("terms.term").alias("term")).groupBy("term").count().collect():
        held[term] = count  # as many rows as the block has terms, at most
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)


def _search(vectors: DataFrame, block: list[tuple], columns: dict[bytes, int], top: int, tree_rows: int) -> DataFrame:
    """The best documents of each task for each query of the block, as ``query, id, score``."""
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, length = totals[0], totals[1] or 1
    weights = _term_weights(vectors, documents, len(columns))
    queries = [(np.array([columns[t] for t in counts]), np.array(list(counts.values()), np.int64))
               for _, counts in block]
    sent = vectors.sparkSession.sparkContext.broadcast((weights, queries))

    def tree_of(rows: pa.Table, weights: np.ndarray) -> BallTree:
        pairs = rows.column("terms").combine_chunks()
        starts = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        at, tf = (pairs.flatten().field(i).to_numpy() for i in (0, 1))
        long = 75 + 25 * rows.column("n").to_numpy() * documents // length
        values = weights[at] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(long, np.diff(starts))))
        return BallTree(Sparse(starts, at, values), rows.column("id").to_numpy(), len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = sent.value
        best = [Best(top) for _ in queries]

        def look(held: list[pa.RecordBatch]) -> None:
            tree = tree_of(pa.Table.from_batches(held), weights)
            for (at, counts), found in zip(queries, best):
                tree.search(at, counts, found)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= tree_rows:
                look(held)
                held = []
        if held:
            look(held)
        yield pa.record_batch([
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])),
            pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            names=["query", "id", "score"])

    full = vectors.where(F.size("terms") > 0).withColumn("id", F.coalesce("id", F.lit(_LAST_ID)))
    return full.mapInArrow(search, "query int, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, *, top: int = TOP, id_col: str = "doc_id",
                     text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
                     block_terms: int = BLOCK_TERMS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """The ``top`` best documents of each query: ``item_id, rank, doc_id, score``.

    Document ids are whole numbers; the lower one comes first at equal scores, and null ids come last.  Documents that
    repeat an id are ranked separately.  Only scores above zero count, so a query without terms (null or empty), or
    whose terms no document holds, has no rows.  Equal query rows count once.
    """
    spark = docs.sparkSession
    key = dict(queries.dtypes)[query_id_col]
    asked = queries.select(query_id_col, query_text_col).distinct().orderBy(query_id_col, query_text_col)
    result = spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")
    for block in query_blocks(asked.toLocalIterator(), block_terms, BLOCK_QUERIES):
        columns = {term: i for i, term in enumerate(dict.fromkeys(t for _, counts in block for t in counts))}
        vectors = written(_vectors(docs, columns, id_col, text_col), "vectors")
        found = _search(vectors, block, columns, top, tree_rows)
        # Rank within a few groups of documents first, so that no query's finds all meet in one task.
        for group in (F.pmod(F.hash("id"), F.lit(32)), F.lit(0)):
            order = Window.partitionBy("query", "part").orderBy(F.desc("score"), "id")
            found = (found.withColumn("part", group).withColumn("rank", F.row_number().over(order))
                     .where(F.col("rank") <= top))
        names = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(block)], f"query int, item_id {key}")
        result = result.unionByName(found.join(F.broadcast(names), "query").select(
            "item_id", "rank", F.when(F.col("id") < _LAST_ID, F.col("id")).alias("doc_id"), "score"))
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
