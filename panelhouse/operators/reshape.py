"""Reshaping: wide to long, headers holding two keys, code recoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: list[str], mapping: dict[str, str],
                    value_name: str = "value", label_name: str = "label",
                    keep_nulls: bool = True) -> DataFrame:
    """Wide to long: one row per id row and mapped column.

    ``mapping`` maps a source column to its label.  Spark's ``unpivot`` keeps
    NULL cells; pass ``keep_nulls=False`` to drop them.
    """
    cells = F.array(*[
        F.struct(F.lit(label).alias(label_name), F.col(col).alias(value_name))
        for col, label in mapping.items()
    ])
    out = df.select(*ids, F.inline(cells))
    return out if keep_nulls else out.where(F.col(value_name).isNotNull())


def recode(col: Column, mapping: dict[str, str], keep_unmapped: bool = True) -> Column:
    """Map aliases to canonical values through a literal map (no join)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, col)
    return F.coalesce(hit, col) if keep_unmapped else hit


# Header forms of a wide year-by-category sheet, in order of preference.
HEADER_FORMS = (
    ("year_space_category", r"^\s*(\d{4})\s+(.+?)\s*$", 1, 2),
    ("category_space_year", r"^\s*(.+?)\s+(\d{4})\s*$", 2, 1),
    ("year_underscore_category", r"^\s*(\d{4})_(.+?)\s*$", 1, 2),
)


def parse_year_category_header(header: Column) -> tuple[Column, Column, Column]:
    """(form rank, year or NULL for a bare category, category text) of a header.

    Ranks follow ``HEADER_FORMS``; a header matching none is a bare category
    with the last rank.
    """
    rank = F.lit(len(HEADER_FORMS) + 1)
    year = F.lit(None).cast("int")
    cat = F.regexp_replace(header, r"^\s+|\s+$", "")
    for i, (_, pattern, y_grp, c_grp) in reversed(list(enumerate(HEADER_FORMS, start=1))):
        hit = header.rlike(pattern)
        rank = F.when(hit, F.lit(i)).otherwise(rank)
        year = F.when(hit, F.regexp_extract(header, pattern, y_grp).cast("int")).otherwise(year)
        cat = F.when(hit, F.regexp_extract(header, pattern, c_grp)).otherwise(cat)
    return rank, year, cat
