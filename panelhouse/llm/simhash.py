"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ.

Fingerprints that differ in at most ``radius`` bits agree in at least one of ``radius + 1`` bit blocks.  Those that
share a block are compared exactly, in tiles, with exclusive-or and bit counts.  A block value that many
fingerprints share is cut into tiles by population count; tile pairs whose counts differ by more than the radius
are never formed, because each differing bit changes the count by at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.components import connected_components
from panelhouse.llm.tables import free_name, table, written

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Fingerprints compared in one piece at most.
TILE_ROWS = 4096

_LANES = np.uint64(0x0101010101010101)


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text: a bit is 1 if over half of the shingles' XXH64 have it.

    A to Z are lower-cased and words end at ASCII white space.  A text of fewer words is one shingle; without words
    the fingerprint is zero.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    digest = xxhash.xxh64_intdigest
    grams = zip(*(w[i:] for i in range(words))) if len(w) > words else [w]
    hashes = np.fromiter((digest(b" ".join(g), SEED) for g in grams), np.uint64)
    # Each byte of `part` counts one bit over up to 255 hashes.
    starts = np.arange(0, len(hashes), 255)
    ones = np.zeros(64, np.int64)
    for bit in range(8):
        part = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        ones[bit::8] = part.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0)
    return int(np.bitwise_or.reduce(np.where(2 * ones > len(hashes), np.uint64(1) << np.arange(64, dtype=np.uint64),
                                             np.uint64(0))))


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long with the same bits."""

    @F.arrow_udf("long")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return each(text)


def _small_groups(key: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked row pairs of equal keys: each row against the next one, the one after it and so on."""
    left, right = [], []
    rows, step = np.arange(len(key) - 1), 1
    while len(rows):
        rows = rows[key[rows] == key[rows + step]]
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= radius]
        left.append(near)
        right.append(near + step)
        step += 1
        rows = rows[rows + step < len(key)]
    return np.concatenate([*left, [0][:0]]).astype(int), np.concatenate([*right, [0][:0]]).astype(int)


def _large_group(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links in one tile: each found row is compared with the rows not found yet."""
    left, right, rest = [], [], np.argsort(np.bitwise_count(bits), kind="stable")
    while len(rest) > 1:
        edge, rest = rest[:1], rest[1:]
        while len(edge) and len(rest):
            now, edge = edge[:64], edge[64:]
            near = np.bitwise_count(bits[now][:, None] ^ bits[rest][None, :]) <= radius
            hit = near.any(0)
            left.append(now[near.argmax(0)[hit]])
            right.append(rest[hit])
            edge, rest = np.concatenate([edge, rest[hit]]), rest[~hit]
    return np.concatenate([*left, [0][:0]]).astype(int), np.concatenate([*right, [0][:0]]).astype(int)


def _tile_links(radius: int):
    """For rows (tile, bits, node) sorted by tile: links that connect all nodes of a tile that are connected there."""

    def found(tile: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        _, first, size = np.unique(tile, return_index=True, return_counts=True)
        few = np.repeat(size <= 32, size)
        at = np.flatnonzero(few)
        a, b = _small_groups(tile[at], bits[at], radius)
        pairs = [(at[a], at[b])]
        for start, n in zip(first[size > 32], size[size > 32]):
            a, b = _large_group(bits[start:start + n], radius)
            pairs.append((start + a, start + b))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        return pa.record_batch([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            if len(held[0]):
                whole = int(np.flatnonzero(held[0] != held[0][-1])[-1]) + 1 if held[0][0] != held[0][-1] else 0
                if whole:
                    yield found(held[0][:whole], held[1][:whole].view(np.uint64), held[2][:whole])
                    held = [h[whole:] for h in held]
        if len(held[0]):
            yield found(held[0], held[1].view(np.uint64), held[2])

    return run


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """From distinct fingerprints ``(bits, node)`` to links ``(a, b)`` that join every pair within ``radius`` bits.

    Pairs that other links already connect are left out, so a group of n near copies gives about n links.
    """
    width = 64 // (radius + 1)
    blocks = [F.struct(F.lit(i).alias("block"),
                       F.shiftrightunsigned("bits", i * width).bitwiseAND((1 << (width if i < radius else 63)) - 1)
                       .alias("value")) for i in range(radius + 1)]
    rows = nodes.select("bits", "node", F.inline(F.array(*blocks)))
    shared = rows.groupBy("block", "value").count().where("count > 1")
    rows = rows.join(shared, ["block", "value"])
    # A large group: one tile for each population count and salt, and one comparison for each pair of near tiles.
    salts = F.ceil(F.col("count") / (4 * TILE_ROWS))
    ones, salt = F.bit_count("bits"), F.pmod(F.xxhash64("node"), "salts")
    own = F.struct(ones.alias("ones"), salt.alias("salt"))
    others = F.flatten(F.transform(
        F.sequence(ones - radius, ones + radius),
        lambda n: F.transform(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1),
                              lambda s: F.struct(n.alias("ones"), s.alias("salt")))))
    pairs = F.transform(others, lambda o: F.xxhash64("block", "value", F.least(own, o), F.greatest(own, o)))
    tiles = F.when(F.col("count") <= TILE_ROWS, F.array(F.xxhash64("block", "value"))).otherwise(pairs)
    tiled = rows.withColumn("salts", salts).select(F.explode(tiles).alias("tile"), "bits", "node")
    return (tiled.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_tile_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and group: ``doc_id, bits, component_id``.

    ``component_id`` is the smallest id that links within ``radius`` bits reach, the document's own included.  Equal
    fingerprints are one node, so copies cost nothing.  Repeated rows each get a row.  Documents without an id get the
    group of their fingerprint, null if no document with an id is in it.
    """
    prints = written(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 fingerprint(F.col(text_col), shingle_words).alias("bits")), "fingerprints")
    nodes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected_components(near_links(nodes.where("node is not null"), radius))
    grouped = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each_group(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without near-duplicates: the document with the smallest id of each group stays, as one row.

    Documents without an id belong to no group and stay.  Where ids repeat, rows are told apart by their fingerprints
    too, so that different texts with one id do not replace each other.
    """
    found = written(near_duplicates(docs, shingle_words=shingle_words, radius=radius), "groups")
    named = found.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    own = free_name(docs, "_bits")
    nodes = named.select("bits", F.col("bits").alias("node")).distinct()
    groups = connected_components(near_links(nodes, radius)).toDF("bits", "group")
    first = (named.join(groups, "bits", "left").groupBy(F.coalesce("group", "bits"))
             .agg(F.min(F.struct("doc_id", F.col("bits").alias(own))).alias("first")).select("first.*"))
    rows = docs.where("doc_id is not null").withColumn(own, fingerprint(F.col("text"), shingle_words))
    kept = rows.join(first, ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: ``doc_id, fingerprint`` (hex), ``component_id``."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
