"""Landed raw inputs: table access, paged JSON replies and drifting survey headers.

Landed tables are read as they are; every parse is a native expression
(``get_json_object``/``from_json``/``inline`` for pages, ``CASE`` over header
families for surveys), so the scan stays columnar and only the needed columns
are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_TABLES = (
    "respondents", "indicator_pages", "country_pages", "share_sheets",
    "population_rows", "projection_cells", "published_figures", "movement_estimates",
)


@dataclass
class LandedInputs:
    """The landed raw tables below one folder, ``{root}/{name}.parquet``."""

    spark: SparkSession
    root: str
    pattern: str = "{root}/{name}.parquet"

    def path(self, name: str) -> str:
        return self.pattern.format(root=self.root.rstrip("/"), name=name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def in_input_order(self, name: str) -> DataFrame:
        """The table with ``_file`` and ``_row``: its landed order, for 'later row wins' rules."""
        return self.table(name).select("*", F.col("_metadata.file_path").alias("_file"),
                                       F.col("_metadata.row_index").alias("_row"))

    @property
    def paths(self) -> list[str]:
        return [self.path(n) for n in LANDED_TABLES]


# -- paged JSON replies: ``[meta, [record, ...]]`` --------------------------------

INDICATOR_RECORD = T.StructType([
    T.StructField("country", T.StructType([T.StructField("id", T.StringType()),
                                           T.StructField("value", T.StringType())])),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

_ID_VALUE = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])

COUNTRY_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("iso2Code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", _ID_VALUE),
    T.StructField("incomeLevel", _ID_VALUE),
])


def page_records(body: Column, record: T.StructType) -> Column:
    """The record array of a ``[meta, records]`` body; NULL when the second
    element is missing, null or not an array of objects (error replies)."""
    second = F.get_json_object(body, "$[1]")
    return F.when(F.trim(second).startswith("["),
                  F.from_json(second, T.ArrayType(record), {"mode": "PERMISSIVE"}))


def flatten_pages(pages: DataFrame, record: T.StructType, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per record with its position in the page.

    Pages without a record array contribute no rows, or with ``outer`` one row without a position.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return (pages.select(*keep, explode(page_records(F.col("body"), record)).alias("pos", "rec"))
            .select(*keep, "pos", "rec.*"))


def pages_without_records(pages: DataFrame, record: T.StructType) -> DataFrame:
    return pages.where(F.coalesce(F.size(page_records(F.col("body"), record)), F.lit(0)) <= 0)


# -- survey microdata with drifting headers -----------------------------------------

@dataclass(frozen=True)
class SurveyLayout:
    name: str
    country: str | None
    year: str
    wave: str | None
    importance: str
    person: str
    attendance: str
    weight: str

    @property
    def columns(self) -> list[str]:
        return [c for c in (self.country, self.year, self.wave, self.importance, self.person,
                            self.attendance, self.weight) if c]


# Column roles per header family, in the order the families are tried.
SURVEY_LAYOUTS = (
    SurveyLayout("current", "b_country_alpha", "a_year", "a_wave", "q173", "q6a", "q171", "w_weight"),
    SurveyLayout("longitudinal", "s003", "s020", "s002vs", "a006", "f034", "f028", "s017"),
    SurveyLayout("legacy", "country_alpha", "year", None, "v9", "v185", "v186", "weight_w"),
)

# Old country aliases recoded before matching.
COUNTRY_ALIASES = {"ROM": "ROU", "SCG": "SRB"}


def survey_roles(df: DataFrame) -> DataFrame:
    """Resolve each respondent row to its header family and role columns.

    A row's family is the first whose columns are filled; a row filling no
    family gets layout NULL.  Only the role columns leave this function, so
    the scan reads just these columns.
    """
    present = set(df.columns)
    layouts = [lay for lay in SURVEY_LAYOUTS if set(lay.columns) & present]

    def filled(lay: SurveyLayout) -> Column:
        cols = [F.col(c).isNotNull() for c in lay.columns if c in present]
        out = F.lit(False)
        for c in cols:
            out = out | c
        return out

    layout = F.lit(None).cast("string")
    for lay in reversed(layouts):
        layout = F.when(filled(lay), F.lit(lay.name)).otherwise(layout)

    def role(attr: str, dtype: str) -> Column:
        out = F.lit(None).cast(dtype)
        for lay in reversed(layouts):
            src = getattr(lay, attr)
            val = F.col(src).cast(dtype) if src and src in present else F.lit(None).cast(dtype)
            out = F.when(F.col("layout") == lay.name, val).otherwise(out)
        return out

    with_layout = df.withColumn("layout", layout)
    return with_layout.select(
        "source_file", "row_in_file", "layout",
        role("country", "string").alias("country_raw"),
        role("year", "int").alias("year"),
        role("wave", "int").alias("wave_raw"),
        role("importance", "int").alias("importance"),
        role("person", "int").alias("person"),
        role("attendance", "int").alias("attendance"),
        role("weight", "double").alias("weight"),
    )
