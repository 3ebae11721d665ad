"""Text clean-up and label formatting as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() only strips spaces; landed text also carries tabs and newlines.
_EDGE_WS = r"^\s+|\s+$"


def strip_edges(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(col) -> Column:
    s = strip_edges(col)
    return F.when(F.length(s) > 0, s)


def normalise_code(col) -> Column:
    """Trim and upper-case an entity code; blank becomes NULL."""
    return F.upper(blank_to_null(col))


def contains_ci(col, word: str) -> Column:
    """Case-insensitive substring test (NULL input gives NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(f"%{word}%")


def match_any(cols: list, words: list[str]) -> Column:
    """True when any column contains any of the words, ignoring case."""
    cond = F.lit(False)
    for c in cols:
        for w in words:
            cond = cond | F.coalesce(contains_ci(c, w), F.lit(False))
    return cond


def format_measure(col, style: str) -> Column:
    """Label text: ``count`` 1,234; ``millions`` 80.0M; ``billions`` 1.10B; ``pct`` 49.3%."""
    c = F.col(col) if isinstance(col, str) else col
    if style == "count":
        s = F.format_number(c, 0)
    elif style == "millions":
        s = F.concat(F.format_string("%.1f", c / F.lit(1e6)), F.lit("M"))
    elif style == "billions":
        s = F.concat(F.format_string("%.2f", c / F.lit(1e9)), F.lit("B"))
    elif style == "pct":
        s = F.concat(F.format_string("%.1f", c.cast("double")), F.lit("%"))
    else:
        raise ValueError(style)
    return F.coalesce(s, F.lit("n/a"))
