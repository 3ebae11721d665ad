"""Aggregates, windows and ordered limits used by the analyses.

Group totals are window sums over already aggregated rows (one row per group),
so a year total never re-reads the fact.  Ordered limits are written as
``orderBy().limit()``, which Spark plans as a per-partition top-k followed by
one small merge (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.functions.numeric import mean_half_up, pct_half_up


def with_share_of_total(df: DataFrame, value: str, within: list[str], dp: int,
                        share: str = "share_pct", total: str | None = None) -> DataFrame:
    """Add ``share = 100 * value / sum(value) over within`` (half-up ``dp``)."""
    w = Window.partitionBy(*within)
    tot = F.sum(value).over(w)
    out = df.withColumn("_total", tot).withColumn(share, pct_half_up(F.col(value), F.col("_total"), dp))
    return out.withColumnRenamed("_total", total) if total else out.drop("_total")


def mean_of(col: str, scale: int, dp: int) -> Column:
    """Unweighted mean of a decimal column (NULLs ignored), half-up to ``dp``."""
    return mean_half_up(F.sum(col), F.count(col), scale, dp)


def exact_median(df: DataFrame, by: list[str], value: str, dp: int, alias: str) -> DataFrame:
    """Exact median per group: middle value, or the mean of the two middle ones.

    Equal values are counted before the shuffle, and the middle is found in the running sum of those counts.  So a
    group costs one row for each different value, however many rows it has.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    last = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("_last", last).withColumn("_all", F.sum("_n").over(group))

    def holds(place: Column) -> Column:
        return ((place <= F.col("_last")) & (place > F.col("_last") - F.col("_n"))).cast("int").cast("decimal(1,0)")

    middles = holds(F.floor((F.col("_all") + 1) / 2)) + holds(F.ceil((F.col("_all") + 1) / 2))
    total = F.sum(F.col(value).cast("decimal(20,6)") * middles)
    return placed.groupBy(*by).agg(F.round(total / 2, dp).alias(alias))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties broken by the caller's keys)."""
    return df.orderBy(*order).limit(k)


def rows_at_group_max(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows equal to their group's maximum; ties all stay, all-NULL groups vanish."""
    w = Window.partitionBy(*by)
    return df.withColumn("_max", F.max(value).over(w)).where(F.col(value) == F.col("_max")).drop("_max")


def first_year_at(value: str, time: str, level) -> Column:
    """Earliest ``time`` with ``value >= level`` (NULL if never)."""
    return F.min(F.when(F.col(value) >= F.lit(level), F.col(time)))


def pivot_value(on: str, anchor, value: str) -> Column:
    """One anchor's value as a column, in the same single aggregation as others."""
    return F.max(F.when(F.col(on) == F.lit(anchor), F.col(value)))
