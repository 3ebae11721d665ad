"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its share of the target size over its present size.  Each document is then
written a Poisson-distributed number of times with that mean, found by inverting the distribution at a hash of the
document's id and the seed, so that a rerun gives the same mix.  A global shuffle follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.tables import free_name, table, written

#: Weights that :func:`tempered_weights` gives: the size to this power.
TEMPERATURE = 0.5
#: A larger mean is split into several draws; for one draw the terms beyond the last are below 1e-40.
LARGEST_MEAN, TERMS = 16.0, 100


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Characters of each source; a null source is a source of its own."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("size"))


def tempered_weights(sizes: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Weights that favour small sources: each size to a power below one."""
    return sizes.select("source", F.pow("size", F.lit(temperature)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float | None = None) -> DataFrame:
    """``source, rate``: how often a document of each source should appear on average.

    ``total`` is the size of the mix in characters, by default that of all sources.  A source without a weight, or
    without text, gets rate zero.
    """
    weights = weights.select(F.col("source").alias("_source"), F.greatest("weight", F.lit(0.0)).alias("_weight"))
    both = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0.0, ["_weight"])
    both = both.withColumn("_weight", F.when(F.col("size") > 0, F.col("_weight")).otherwise(0.0))
    sums = both.agg(F.sum("_weight").alias("_weights"), F.sum("size").alias("_sizes"))
    target = F.lit(total) if total is not None else F.col("_sizes")
    rate = F.try_divide(F.col("_weight") * target, F.col("_weights") * F.col("size"))
    return both.join(F.broadcast(sums)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _terms(mean: Column) -> Column:
    """The first values of the Poisson distribution function with this mean."""
    first = F.exp(-mean)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)), F.struct(first.alias("p"), F.array(first).alias("sums")),
        lambda done, k: F.struct(
            (done.p * mean / k).alias("p"),
            F.concat(done.sums, F.array(F.element_at(done.sums, -1) + done.p * mean / k)).alias("sums")),
        lambda done: done.sums)


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0, copy_col: str = "copy", id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs``, each repeated as its source's ``rates`` ask, in random order, with the number of the copy from 1.

    A document of a source without a rate is left out.  Rows with the same id get the same count; without an id the
    text decides.  ``copy_col`` replaces a column of that name.
    """
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    own = free_name(docs, "_mix")
    plan = written(rates.where("rate > 0").select(F.struct(
        "source", draws.alias("draws"), _terms(F.col("rate") / draws).alias("terms")).alias(own)), "rates")

    def uniform(draw: Column) -> Column:
        own = F.when(F.col(id_col).isNull(), F.col(text_col))
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, F.col(id_col), own), 11) / F.lit(float(1 << 53))

    def count(draw: Column) -> Column:
        at = uniform(draw)
        return F.size(F.filter(f"{own}.terms", lambda term: term <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col(f"{own}.draws")), F.lit(0), lambda n, draw: n + count(draw))
    rows = docs.join(plan, F.col(source_col).eqNullSafe(F.col(f"{own}.source"))).withColumn(own, copies)
    rows = rows.where(F.col(own) > 0).withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col(own))))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col(id_col), F.col(copy_col), F.length(text_col))
    return rows.withColumn(own, place).repartition(own).sortWithinPartitions(own).drop(own)


def tempered_mix(docs: DataFrame, seed: int = 0, copy_col: str = "copy") -> DataFrame:
    """``docs`` mixed to tempered weights at about their present total size (see :func:`mix_sources`)."""
    sizes = written(source_sizes(docs), "sizes")
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes)), seed=seed, copy_col=copy_col)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed to tempered source weights, in random order."""
    return tempered_mix(table(spark, data_dir, "documents"))
