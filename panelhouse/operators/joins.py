"""Joins with size-checked broadcasts and entity resolution.

A side is broadcast only when its row count is known to be under a bound
(``BROADCAST_MAX_ROWS``); past the bound the join is left to the planner
(sort-merge, with AQE splitting skewed partitions).  Dimension row counts come
from the warehouse manifest, so the check costs no extra job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound for broadcasting a side: a dimension of a million rows of a few
# short columns stays far below executor memory on any realistic cluster.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if its known row count is within ``max_rows``.

    ``rows`` is the count recorded when the table was written.  Without a
    known count no hint is given: adaptive execution measures the shuffled
    side at run time and switches to a broadcast only below its own size
    threshold, so an unbounded side is never forced into memory.
    """
    if rows is None or rows > max_rows:
        return df
    return F.broadcast(df)


def unique_lookup(dim: DataFrame, match_col: Column, value_col: str, alias: str) -> DataFrame:
    """A lookup ``match -> value`` with one row per match text (smallest value wins)."""
    return (dim.select(match_col.alias("__m"), F.col(value_col).alias(alias))
            .where(F.col("__m").isNotNull())
            .groupBy("__m").agg(F.min(alias).alias(alias)))


def resolve_code(df: DataFrame, code: Column, dim: DataFrame, dim_rows: int | None,
                 out: str = "iso3", by_iso2: bool = True) -> DataFrame:
    """Add ``out``: the dimension's iso3 for ``code`` matched on iso3, else iso2.

    Both lookups are exact; an unmatched code gives NULL.
    """
    by3 = small_side(unique_lookup(dim, F.col("iso3"), "iso3", "_by3"), dim_rows)
    res = df.withColumn("__probe", code).join(by3, F.col("__probe") == F.col("__m"), "left").drop("__m")
    if by_iso2:
        by2 = small_side(unique_lookup(dim, F.col("iso2"), "iso3", "_by2"), dim_rows)
        res = res.join(by2, F.col("__probe") == F.col("__m"), "left").drop("__m")
        res = res.withColumn(out, F.coalesce("_by3", "_by2")).drop("_by3", "_by2")
    else:
        res = res.withColumn(out, F.col("_by3")).drop("_by3")
    return res.drop("__probe")


def resolve_name(df: DataFrame, name: Column, dim: DataFrame, dim_rows: int | None,
                 out: str = "iso3", fold_case: bool = True) -> DataFrame:
    """Add ``out``: the iso3 of the dimension member with this (trimmed) name."""
    key = F.lower(F.col("country_name")) if fold_case else F.col("country_name")
    probe = F.lower(name) if fold_case else name
    lk = small_side(unique_lookup(dim, key, "iso3", "_byname"), dim_rows)
    return (df.withColumn("__probe", probe).join(lk, F.col("__probe") == F.col("__m"), "left")
            .drop("__m", "__probe").withColumnRenamed("_byname", out))


def dim_join(fact: DataFrame, dim: DataFrame, on: list[str] | str, rows: int | None,
             how: str = "inner") -> DataFrame:
    """Star join of a fact to one dimension, broadcasting a checked-size dim."""
    return fact.join(small_side(dim, rows), on, how)
