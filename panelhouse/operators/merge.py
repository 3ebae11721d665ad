"""Set-based upserts, get-or-create members and winners per key.

Everything is a join or an aggregation, never a driver loop.  Winner
selection uses ``max``/``min`` over a struct whose leading fields are the
ordering, so it runs as a partial (map-side) aggregation: a key holding a
third of all rows is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERWRITE = "overwrite"   # matched key: take the new value, even NULL
COALESCE = "coalesce"     # matched key: a new NULL keeps the old value
KEEP = "keep"             # matched key: keep the old value


def winners(df: DataFrame, key: list[str], order: list[str], payload: list[str],
            latest: bool = True, count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest (or smallest) ``order``.

    Ties on the full ordering are broken by the payload, so the result never
    depends on partitioning.  With ``count_as`` the number of candidate rows
    per key is returned as well (used for skip reports).
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in payload])
    agg = F.max(packed) if latest else F.min(packed)
    aggs = [agg.alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_w.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def merge(target: DataFrame, incoming: DataFrame, key: list[str], policy: dict[str, str],
          stamp: dict[str, Column] | None = None) -> DataFrame:
    """Upsert ``incoming`` into ``target`` on ``key`` (NULL key parts match).

    New keys take every incoming column; matched keys follow ``policy`` per
    column (columns not listed keep the target value); ``stamp`` columns (for
    example ``loaded_at``) are set on every new or matched row.  ``incoming``
    must be unique on ``key``; callers reduce it with ``winners`` first.
    One full outer join; both sides are small per-source slices in practice.
    """
    stamp = stamp or {}
    # Each side's columns get their own prefix, so the join resolves even when
    # both sides come from the same table (a rerun merging a table into itself).
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in incoming.columns], F.lit(True).alias("_in_i"))
    on = reduce(lambda a, b: a & b, [F.col(f"t_{k}").eqNullSafe(F.col(f"i_{k}")) for k in key])
    joined = t.join(i, on, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_i = F.coalesce(F.col("_in_i"), F.lit(False))
    out = []
    for c in target.columns:
        tc, ic = F.col(f"t_{c}"), F.col(f"i_{c}") if c in incoming.columns else None
        if c in key:
            expr = F.when(in_t, tc).otherwise(ic)
        elif c in stamp:
            expr = F.when(in_i, stamp[c]).otherwise(tc)
        elif ic is None:
            expr = tc
        else:
            rule = policy.get(c, KEEP)
            if rule == OVERWRITE:
                matched = ic
            elif rule == COALESCE:
                matched = F.coalesce(ic, tc)
            else:
                matched = tc
            expr = F.when(in_t & in_i, matched).when(in_i, ic).otherwise(tc)
        out.append(expr.alias(c))
    return joined.select(*out)


def missing_keys(incoming: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is absent from ``target`` (anti-join)."""
    return incoming.join(target.select(*key).distinct(), key, "left_anti")


def ensure_members(dim: DataFrame, candidates: DataFrame, key: str, order: list[str],
                   payload: list[str], defaults: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Get-or-create: add candidates whose ``key`` is not in ``dim``.

    Existing members stay untouched; among new candidates for one key the
    first by ``order`` wins.  Returns ``(new_dim, created)``.
    """
    defaults = defaults or {}
    fresh = missing_keys(candidates.where(F.col(key).isNotNull()), dim, [key])
    created = winners(fresh, [key], order, payload, latest=False)
    cols = []
    for c in dim.columns:
        if c == key or c in payload:
            cols.append(F.col(c).cast(dict(dim.dtypes)[c]).alias(c))
        elif c in defaults:
            cols.append(defaults[c].cast(dict(dim.dtypes)[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(dict(dim.dtypes)[c]).alias(c))
    created = created.select(*cols)
    return dim.unionByName(created), created
