"""Load reports, constraint checks and null and coverage profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.schema import TableSpec

REPORT_SCHEMA = "job string, status string, reason string, rows bigint"

LOADED = "loaded"
SKIPPED = "skipped"


def tag_report(tagged: DataFrame, job: str, reason_col: str = "reason",
               weight_col: str | None = None) -> DataFrame:
    """Count input rows by skip reason (NULL reason means loaded).

    ``weight_col`` carries pre-aggregated row counts, so reports can be built
    from already reduced relations without re-reading the input.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    reason = F.col(reason_col)
    out = (tagged.groupBy(reason.alias("reason"))
           .agg(F.sum(w).cast("bigint").alias("rows"))
           .where(F.col("rows") > 0))
    return out.select(
        F.lit(job).alias("job"),
        F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(SKIPPED)).alias("status"),
        "reason", "rows",
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_violations(tables: dict[str, DataFrame], specs: dict[str, TableSpec],
                          misfits: DataFrame | None = None) -> DataFrame:
    """Not-null, unique, foreign-key, length and precision failures.

    One row per (table, rule, column) with a positive count.  Each table is
    scanned once for its row-level rules (all ``count_if`` in one aggregate);
    uniqueness is a grouped count over the key (NULL key parts compare equal,
    as ``groupBy`` does); foreign keys are anti-joins against parent ids.
    Written tables hold only measures that fit, so those that did not come
    from ``misfits``: ``table_name``, ``column_name`` and ``rows``.
    """
    frames = []
    if misfits is not None:
        frames.append(misfits.groupBy("table_name", F.lit("precision").alias("rule"), "column_name")
                      .agg(F.sum("rows").cast("bigint").alias("violations")))
    for name, spec in specs.items():
        df = tables[name]
        checks = []
        for c in spec.columns:
            if not c.nullable:
                checks.append(("not_null", c.name, F.count_if(F.col(c.name).isNull())))
            if c.max_len is not None:
                checks.append(("length", c.name, F.count_if(F.length(c.name) > c.max_len)))
        row = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
        stack = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("violations"))
            for i, (rule, col, _) in enumerate(checks)
        ])
        frames.append(row.select(F.lit(name).alias("table_name"), F.inline(stack)))
        for key_cols, label in ((list(spec.natural_key), "+".join(spec.natural_key)), ([spec.id_col], spec.id_col)):
            dup = (df.groupBy(*key_cols).count().where(F.col("count") > 1)
                   .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")))
            frames.append(dup.select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                                     F.lit(label).alias("column_name"), "violations"))
        for child, (parent, parent_col) in spec.foreign_keys.items():
            parents = tables[parent].select(F.col(parent_col).alias("_p")).distinct()
            orphans = (df.select(child).join(parents, F.col(child) == F.col("_p"), "left_anti")
                       .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))
            frames.append(orphans.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                         F.lit(child).alias("column_name"), "violations"))
    return union_all(frames).where(F.col("violations") > 0)
