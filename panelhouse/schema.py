"""The seven-table star schema: declared columns, keys and limits.

Each ``TableSpec`` is the single source of truth used to conform rows before a
write (``conform``), to check a written warehouse (constraint checks) and to
give every table a stable surrogate id (a hash of its natural key, so ids
survive reloads and never depend on partitioning).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    nullable: bool = True
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    id_col: str
    natural_key: tuple[str, ...]
    columns: tuple[Col, ...]
    # child column -> (parent table, parent key column); resolved through ids
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.dtype), c.nullable) for c in self.columns]
        )


DIM_COUNTRY = TableSpec(
    "dim_country", "country_id", ("iso3",),
    (
        Col("country_id", "bigint", False),
        Col("iso3", "string", False, 3),
        Col("iso2", "string", True, 2),
        Col("country_name", "string", False, 100),
        Col("region", "string", True, 60),
        Col("sub_region", "string", True, 60),
        Col("wb_income_group", "string", True, 30),
        Col("created_at", "timestamp_ntz"),
    ),
)

DIM_RELIGION = TableSpec(
    "dim_religion", "religion_id", ("religion_name",),
    (
        Col("religion_id", "bigint", False),
        Col("religion_name", "string", False, 60),
        Col("religion_family", "string", True, 40),
        Col("propagation_model", "string", True, 40),
        Col("has_conversion_mandate", "boolean"),
        Col("notes", "string"),
        Col("created_at", "timestamp_ntz"),
    ),
)

DIM_YEAR = TableSpec(
    "dim_year", "year_id", ("year",),
    (
        Col("year_id", "bigint", False),
        Col("year", "int", False),
        Col("decade", "int"),
        Col("century", "int"),
        Col("is_projection", "boolean"),
    ),
)

# Facts carry the natural key columns (iso3, religion_name, year) next to the
# surrogate foreign ids so analyses filter and group without re-joining dims.
FACT_POPULATION = TableSpec(
    "fact_religious_population", "pop_id", ("iso3", "religion_name", "year", "source"),
    (
        Col("pop_id", "bigint", False),
        Col("country_id", "bigint", False),
        Col("religion_id", "bigint", False),
        Col("year_id", "bigint", False),
        Col("iso3", "string", False, 3),
        Col("religion_name", "string", False, 60),
        Col("year", "int", False),
        Col("affiliated_count", "bigint"),
        Col("affiliated_pct_country", "decimal(6,3)"),
        Col("country_total_pop", "bigint"),
        Col("source", "string", False, 50),
        Col("is_projection", "boolean"),
        Col("notes", "string"),
        Col("loaded_at", "timestamp_ntz"),
    ),
    {"country_id": ("dim_country", "country_id"), "religion_id": ("dim_religion", "religion_id"),
     "year_id": ("dim_year", "year_id")},
)

SURVEY_PCT_COLUMNS = (
    "pct_religion_very_important", "pct_religion_rather_important", "pct_religion_not_very",
    "pct_religion_not_at_all", "pct_attend_weekly", "pct_attend_monthly", "pct_self_religious",
    "pct_convinced_atheist",
)

FACT_SURVEY = TableSpec(
    "fact_wvs_religiosity", "wvs_id", ("iso3", "year", "wave"),
    (
        Col("wvs_id", "bigint", False),
        Col("country_id", "bigint", False),
        Col("year_id", "bigint", False),
        Col("iso3", "string", False, 3),
        Col("year", "int", False),
        Col("wave", "int", False),
        *(Col(c, "decimal(5,2)") for c in SURVEY_PCT_COLUMNS),
        Col("sample_size", "int"),
        Col("source", "string", True, 30),
        Col("loaded_at", "timestamp_ntz"),
    ),
    {"country_id": ("dim_country", "country_id"), "year_id": ("dim_year", "year_id")},
)

MEDIA_COLUMNS = ("radio_per_100", "tv_per_100", "mobile_per_100", "internet_pct")

FACT_MEDIA = TableSpec(
    "fact_media_penetration", "media_id", ("iso3", "year", "source"),
    (
        Col("media_id", "bigint", False),
        Col("country_id", "bigint", False),
        Col("year_id", "bigint", False),
        Col("iso3", "string", False, 3),
        Col("year", "int", False),
        Col("radio_per_100", "decimal(7,2)"),
        Col("tv_per_100", "decimal(7,2)"),
        Col("mobile_per_100", "decimal(7,2)"),
        Col("internet_pct", "decimal(6,2)"),
        Col("source", "string", True, 30),
        Col("loaded_at", "timestamp_ntz"),
    ),
    {"country_id": ("dim_country", "country_id"), "year_id": ("dim_year", "year_id")},
)

FACT_MOVEMENT = TableSpec(
    "fact_pentecostal_growth", "pent_id", ("iso3", "year", "movement", "source"),
    (
        Col("pent_id", "bigint", False),
        Col("country_id", "bigint", False),
        Col("year_id", "bigint", False),
        Col("iso3", "string", False, 3),
        Col("year", "int", False),
        Col("movement", "string", True, 80),
        Col("adherents", "bigint"),
        Col("pct_of_country_pop", "decimal(6,3)"),
        Col("pct_of_christians", "decimal(6,3)"),
        Col("source", "string", False, 50),
        Col("notes", "string"),
        Col("loaded_at", "timestamp_ntz"),
    ),
    {"country_id": ("dim_country", "country_id"), "year_id": ("dim_year", "year_id")},
)

TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (DIM_COUNTRY, DIM_RELIGION, DIM_YEAR, FACT_POPULATION, FACT_SURVEY, FACT_MEDIA, FACT_MOVEMENT)
}
TABLE_ORDER = tuple(TABLES)


def surrogate_id(*cols: str | Column) -> Column:
    """Stable bigint id from a natural key (NULL parts hash as NULL)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select exactly the declared columns, in order, cast to declared types.

    Missing columns become typed NULLs; decimals use ``try_cast`` so a value
    that does not fit its declared precision becomes NULL instead of failing
    the whole load (the constraint check reports such columns upstream).
    """
    out = []
    for c in spec.columns:
        if c.name in df.columns:
            expr = F.col(c.name)
            expr = expr.try_cast(c.dtype) if c.dtype.startswith("decimal") else expr.cast(c.dtype)
        else:
            expr = F.lit(None).cast(c.dtype)
        out.append(expr.alias(c.name))
    return df.select(*out)


def empty(spark, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.struct)
