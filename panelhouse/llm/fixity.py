"""Fixity audit of archive replicas with Merkle trees.

A tree has the records' digests as leaves.  Above them stand ordered offset ranges of a file, each level sixteen times
as wide as the one below, then the files, groups of files and the root.  Two replicas with the same root are the same;
otherwise the audit follows only branches whose digests differ, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.tables import written

#: Bytes of the lowest ranges, the factor from level to level, and the number of range levels.
RANGE_BYTES, FANOUT, LEVELS = 1 << 18, 16, 3
FILE_GROUPS = 1024


def _digest(order: str) -> Column:
    """One digest of a group's digests, in the order of a column."""
    parts = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.concat_ws(",", F.transform(parts, lambda p: F.concat_ws(":", p[order], p.digest))), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The tree of records ``(file, offset, length, record_id, digest)``, from the root to the records.

    Each level but the root names its parent: ``parent, node, digest``.  A digest covers at most one lowest range of
    records, sixteen ranges, or one group of files.
    """
    level = written(records, "records").withColumn("part", F.floor(F.col("offset") / RANGE_BYTES))
    levels = [level.withColumn("parent", F.struct("file", "part"))]
    ranges = level.groupBy("file", "part").agg(_digest("offset").alias("digest"))
    for _ in range(LEVELS):
        ranges = written(ranges, "ranges").withColumn("above", F.floor(F.col("part") / FANOUT))
        levels.append(ranges.select(F.struct("file", F.col("above").alias("part")).alias("parent"),
                                    F.struct("file", "part").alias("node"), "digest"))
        ranges = ranges.groupBy("file", F.col("above").alias("part")).agg(_digest("part").alias("digest"))
    # The widest ranges of a file hang below the file itself.
    top = written(ranges, "ranges")
    levels.append(top.select(F.col("file").alias("parent"), F.struct("file", "part").alias("node"), "digest"))
    files = top.groupBy("file").agg(_digest("part").alias("digest"))
    files = written(files.withColumn("group", F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS))), "files")
    levels.append(files.select(F.col("group").alias("parent"), F.col("file").alias("node"), "digest"))
    groups = written(files.groupBy("group").agg(_digest("file").alias("digest")), "groups")
    levels.append(groups.select(F.lit(0).alias("parent"), F.col("group").alias("node"), "digest"))
    levels.append(groups.agg(_digest("group").alias("digest")).select(F.lit(0).alias("node"), "digest"))
    return levels[::-1]


def _unequal(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both sides whose digests differ, or that one side lacks."""
    left, right = (side.select(*keys, F.col("digest").alias(name)) for side, name in ((a, "first"), (b, "second")))
    return left.join(right, keys, "full").where(~F.col("first").eqNullSafe(F.col("second")))


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file, offset, length, record_id, status``.

    ``status`` is ``changed`` (other bytes at the same place), ``missing`` (only the first replica has a record
    there) or ``extra`` (only the second one).  Length and id are the first replica's where it has the record.
    Identical replicas give no rows, after a comparison of their roots alone.
    """
    one, two = hash_tree(first), hash_tree(second)
    bad = _unequal(one[0], two[0], ["node"]).select("node")
    if bad.isEmpty():
        within = one[-1].select("parent").limit(0)
    else:
        for a, b in zip(one[1:-1], two[1:-1]):
            # Written, because both replicas read it: the plan would double from level to level.
            within = bad.withColumnRenamed("node", "parent")
            bad = written(_unequal(a.join(within, "parent", "left_semi"), b.join(within, "parent", "left_semi"),
                                   ["node"]).select("node"), "unequal")
        within = bad.withColumnRenamed("node", "parent")
    a, b = (side[-1].join(within, "parent", "left_semi").select(
        "file", "offset", F.struct("length", "record_id", "digest").alias(name))
        for side, name in ((one, "a"), (two, "b")))
    both = a.join(b, ["file", "offset"], "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return both.select("file", "offset", F.coalesce("a.length", "b.length").alias("length"),
                       F.coalesce("a.record_id", "b.record_id").alias("record_id"), status.alias("status"))
