"""The twelve load jobs that fill the star from the landed inputs.

Each job reads the landed input it owns plus the star as the previous job
left it (already written, so lineage is cut between jobs), and returns the
tables it changed, the batch it loaded (its own result rows), a report of
input rows by status and reason, and optional detail tables.  Jobs never
collect rows to the driver: lookups are size-checked broadcast joins,
winners per key are partial aggregations, and merges are one null-safe full
outer join per changed table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.numeric import (
    millions_to_count, nan_to_null, parse_number, pct_half_up, share_to_count, to_decimal, year_of,
)
from panelhouse.functions.text import blank_to_null, normalise_code, strip_edges
from panelhouse.operators.joins import resolve_code, resolve_name, small_side
from panelhouse.operators.merge import COALESCE, OVERWRITE, ensure_members, merge, missing_keys, winners
from panelhouse.operators.quality import tag_report, union_all
from panelhouse.operators.reshape import parse_year_category_header, recode, unpivot_columns
from panelhouse.plans import seeds
from panelhouse.schema import (
    DIM_COUNTRY, FACT_MEDIA, FACT_MOVEMENT, FACT_POPULATION, FACT_SURVEY,
    MEDIA_COLUMNS, SURVEY_PCT_COLUMNS, conform, surrogate_id,
)
from panelhouse.sources.landed import (
    COUNTRY_ALIASES, COUNTRY_RECORD, INDICATOR_RECORD, LandedInputs, flatten_pages,
    pages_without_records, survey_roles,
)
from panelhouse.sources.staging import first_available, new_attempt, stage_csv, stage_once

if TYPE_CHECKING:
    from panelhouse.plans.warehouse import Warehouse

ORDER_LINE = ["landed_at", "file_name", "line_no"]

# Why a row is skipped whose measure does not fit the declared decimal.
TOO_LARGE = "too large"


@dataclass
class LoadState:
    """The star as the previous job left it, plus run-wide settings."""

    star: Warehouse
    raw: LandedInputs
    run_ts: datetime
    stage_dir: str

    @property
    def spark(self) -> SparkSession:
        return self.star.spark

    def t(self, name: str) -> DataFrame:
        return self.star.table(name)

    def rows(self, name: str) -> int:
        return self.star.rows(name)

    @property
    def stamp(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp_ntz")

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written and read back.

        The outputs of a job share most of their steps.  Each of them would otherwise plan and compute these steps
        again, at the same time as the others, which takes much of the driver's memory.
        """
        path = new_attempt(f"{self.stage_dir}/{name}")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass
class StepOutput:
    tables: dict[str, DataFrame]
    batch: DataFrame
    report: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)


# -- shared helpers --------------------------------------------------------------

def _category(col: Column) -> Column:
    return recode(col, seeds.PUBLISHED_CATEGORIES, keep_unmapped=False)


def _year_rows(years: DataFrame, projection: Column) -> DataFrame:
    y = F.col("year")
    return years.select(
        surrogate_id("year").alias("year_id"), y.cast("int").alias("year"),
        (y - y % 10).cast("int").alias("decade"), (y - y % 100).cast("int").alias("century"),
        projection.alias("is_projection"),
    )


def add_years(st: LoadState, years: DataFrame, projection: Column | None = None) -> DataFrame:
    """dim_year with any new years of ``years`` (column ``year``) added."""
    if projection is None:
        projection = F.col("year").isin(*seeds.PROJECTION_YEARS)
    cand = _year_rows(years.where(F.col("year").isNotNull()).select("year").distinct(), projection)
    new_dim, _ = ensure_members(st.t("dim_year"), cand.withColumn("_o", F.col("year")), "year", ["_o"],
                                ["year_id", "decade", "century", "is_projection"])
    return new_dim


def add_countries(st: LoadState, cand: DataFrame, order: list[str]) -> DataFrame:
    """dim_country with unknown iso3 codes of ``cand`` created (first by order wins)."""
    cand = cand.withColumn("country_id", surrogate_id("iso3"))
    payload = [c for c in ("country_id", "country_name", "region", "iso2", "wb_income_group") if c in cand.columns]
    new_dim, _ = ensure_members(st.t("dim_country"), cand, "iso3", order, payload,
                                {"created_at": st.stamp})
    return new_dim


# Years that load_dimensions seeds.  Later jobs add others to dim_year, which must not change what a reload accepts.
SEEDED_YEARS = sorted(set(seeds.REPORTING_YEARS) | set(seeds.SURVEY_YEARS))


def _known_years(st: LoadState) -> DataFrame:
    return small_side(st.t("dim_year").select("year", F.col("is_projection").alias("_year_proj")),
                      st.rows("dim_year"))


def population_rows(st: LoadState, df: DataFrame, source: str) -> DataFrame:
    """Conform population facts: ids from natural keys, source, stamp."""
    out = (df.withColumn("source", F.lit(source))
           .withColumn("country_id", surrogate_id("iso3"))
           .withColumn("religion_id", surrogate_id("religion_name"))
           .withColumn("year_id", surrogate_id("year"))
           .withColumn("pop_id", surrogate_id("iso3", "religion_name", "year", "source"))
           .withColumn("loaded_at", st.stamp))
    return conform(out, FACT_POPULATION)


def population_part(source: str) -> str:
    """The part of the population fact that holds the rows of ``source``.

    ``source`` is part of the natural key, so a batch of one source can only match rows of that part.  Merges and
    anti-joins read and write it alone.
    """
    return f"fact_religious_population/{source}"


def _merge_population(st: LoadState, batch: DataFrame, source: str, policy: dict[str, str]) -> DataFrame:
    """The part of ``source`` after an upsert of a batch of that source."""
    return merge(st.t(population_part(source)), batch, list(FACT_POPULATION.natural_key), policy,
                 {"loaded_at": st.stamp})


def _append_population(st: LoadState, batch: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """The part of ``source`` with the batch rows whose key is not loaded yet, and those rows."""
    mine = st.t(population_part(source))
    fresh = missing_keys(batch, mine, list(FACT_POPULATION.natural_key))
    return mine.unionByName(fresh), fresh


def _report(job: str, *parts: DataFrame) -> DataFrame:
    """The load report from rows with a ``reason`` (NULL if loaded) and how many input rows they stand for, ``w``."""
    return tag_report(union_all([p.select("reason", "w") for p in parts]), job, weight_col="w")


def _outcomes(rows: DataFrame, *outcomes: tuple[Column | str | None, Column | int]) -> DataFrame:
    """Report rows from one pass over ``rows``: for each of them, a reason and a number of input rows per outcome."""
    return rows.select(F.inline(F.array(*(
        F.struct((reason if isinstance(reason, Column) else F.lit(reason)).cast("string").alias("reason"),
                 (w if isinstance(w, Column) else F.lit(w)).cast("bigint").alias("w")) for reason, w in outcomes))))


def _chosen(best: DataFrame) -> DataFrame:
    """Report rows of winners: one input row is loaded, the other ``_n - 1`` are superseded."""
    return _outcomes(best, (None, 1), ("superseded", F.col("_n") - 1))


def _skipped(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Report rows of input rows that are skipped for their ``reason``."""
    return rows.where(F.col("reason").isNotNull()).select("reason", (F.lit(1) if weight is None else weight).alias("w"))


def _misfits(rows: DataFrame, table: str, column: str, value: Column, weight: Column | None = None) -> DataFrame:
    """The raw measures among ``rows`` that were skipped because they do not fit ``column``."""
    return (rows.where(F.col("reason") == TOO_LARGE)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "iso3", "year",
                    value.cast("string").alias("value"), (F.lit(1) if weight is None else weight).alias("rows")))


def _fits_share(value: Column) -> Column:
    """Whether a percentage fits its column, also when it is rounded to two places first."""
    return value.isNull() | to_decimal(value, 5, 2).isNotNull() & to_decimal(value, 6, 3).isNotNull()


def _file_kind(path: Column) -> Column:
    return F.regexp_extract(path, r"(?:^|/)([a-z_]+?)_\d+\.[A-Za-z]+$", 1)


# -- load_dimensions ---------------------------------------------------------------

def load_dimensions(st: LoadState) -> StepOutput:
    """Seed the category and year dimensions; existing members stay."""
    spark = st.spark
    rel = spark.createDataFrame(list(seeds.RELIGION_SEED),
                                "religion_name string, religion_family string, propagation_model string, "
                                "has_conversion_mandate boolean")
    rel = rel.withColumn("religion_id", surrogate_id("religion_name")).withColumn("_o", F.lit(0))
    dim_rel, _ = ensure_members(st.t("dim_religion"), rel, "religion_name", ["_o"],
                                ["religion_id", "religion_family", "propagation_model", "has_conversion_mandate"],
                                {"created_at": st.stamp})
    years = spark.createDataFrame([(y,) for y in SEEDED_YEARS], "year int")
    seeded = _year_rows(years, F.col("year").isin(*seeds.PROJECTION_YEARS))
    dim_year = add_years(st, years)
    n_seed = len(SEEDED_YEARS) + len(seeds.RELIGION_SEED)
    report = spark.createDataFrame([("load_dimensions", "loaded", None, n_seed)],
                                   "job string, status string, reason string, rows bigint")
    return StepOutput({"dim_religion": dim_rel, "dim_year": dim_year},
                      seeded.select("year", "decade", "century", "is_projection"), report)


# -- load_key_figures --------------------------------------------------------------

def _published_misfits(rows: DataFrame) -> DataFrame:
    return _misfits(rows, "fact_religious_population", "affiliated_pct_country", F.col("pct"))


def load_key_figures(st: LoadState) -> StepOutput:
    """World and regional counts; later input rows win; unknown codes become countries."""
    src = st.raw.in_input_order("published_figures").where(F.col("figure_set") == "key_figures")
    rows = (src.withColumn("religion_name", _category(F.col("category")))
            .withColumn("iso3", recode(F.col("code"), seeds.KEY_FIGURE_RECODES))
            .join(_known_years(st).where(F.col("year").isin(*SEEDED_YEARS)), "year", "left"))
    rows = rows.withColumn("reason", F.when(F.col("religion_name").isNull(), "unknown category")
                           .when(F.col("_year_proj").isNull(), "unknown year")
                           .when(~_fits_share(F.col("pct")), TOO_LARGE))
    rows = st.written(rows, "key_figures")
    ok = rows.where(F.col("reason").isNull())
    best = winners(ok, ["iso3", "religion_name", "year"], ["_file", "_row"],
                   ["count", "pct", "_year_proj"], latest=True, count_as="_n")
    dim_country = add_countries(
        st, ok.select("iso3", F.col("entity_name").alias("country_name"), "region", "_file", "_row"),
        ["_file", "_row"])
    batch = best.select("iso3", "religion_name", "year", F.col("count").alias("affiliated_count"),
                        to_decimal("pct", 6, 3).alias("affiliated_pct_country"),
                        F.col("_year_proj").alias("is_projection"))
    batch = population_rows(st, batch, seeds.SRC_KEY)
    fact = _merge_population(st, batch, seeds.SRC_KEY, {"affiliated_count": OVERWRITE,
                                                         "affiliated_pct_country": OVERWRITE,
                                                         "is_projection": OVERWRITE})
    report = _report("load_key_figures", _skipped(rows), _chosen(best))
    out_cols = ["iso3", "religion_name", "year", "affiliated_count", "affiliated_pct_country", "source",
                "is_projection"]
    return StepOutput({"dim_country": dim_country, population_part(seeds.SRC_KEY): fact},
                      batch.select(*out_cols), report, {"misfits": _published_misfits(rows)})


# -- load_wide_projections -----------------------------------------------------------

_AGGREGATE_NAMES = ("", "nan", "total", "world")


def load_wide_projections(st: LoadState) -> StepOutput:
    """Counts from a melted wide projection sheet, matched to countries by name."""
    cells = st.raw.table("projection_cells")
    rank, hyear, hcat = parse_year_category_header(F.col("header"))
    cells = (cells.withColumn("_name", strip_edges("country"))
             .withColumn("_rank", rank).withColumn("_hyear", hyear)
             .withColumn("religion_name", _category(hcat)))
    sheet_years = F.array(*[F.lit(y) for y in seeds.PROJECTION_SHEET_YEARS])
    # Per sheet, year and category: the preferred header present in that sheet.
    headers = cells.select("sheet", "header", "_rank", "_hyear", "religion_name").distinct()
    chosen = (headers.where(F.col("religion_name").isNotNull())
              .withColumn("year", F.explode(F.when(F.col("_hyear").isNull(), sheet_years)
                                            .otherwise(F.array(F.col("_hyear")))))
              .where(F.col("year").isin(*seeds.PROJECTION_SHEET_YEARS))
              .groupBy("sheet", "year", "religion_name")
              .agg(F.min(F.struct("_rank", "header")).alias("_c"))
              .select("sheet", "year", "religion_name", F.col("_c.header").alias("header")))
    # Each cell carries the years that its header gives.  Cells are as many as the input and compress well, so a later
    # join with their years could take their small file for a small table and send them all through the driver.
    header_years = chosen.groupBy("sheet", "header").agg(F.collect_set("year").alias("_years"))
    # Names resolve against the warehouse countries and the landed country
    # metadata, so the match does not depend on which job created a country.
    meta = metadata_latest(_metadata_records(st.raw.table("country_pages")))
    known = st.t("dim_country").select("iso3", "country_name").unionByName(
        meta.select("iso3", "country_name"))
    tagged = (cells.join(header_years, ["sheet", "header"], "left")
              .withColumn("_count", parse_number(F.col("cell"), integral=True)))
    tagged = resolve_name(tagged, F.col("_name"), known, None)
    is_agg = F.col("_name").isNull() | F.lower(F.col("_name")).isin(*_AGGREGATE_NAMES)
    cells_tagged = tagged.withColumn(
        "reason",
        F.when(is_agg, "aggregate row")
        .when(F.col("iso3").isNull(), "unknown country")
        .when(F.col("religion_name").isNull(), "unknown category")
        .when(F.col("_hyear").isNotNull() & ~F.col("_hyear").isin(*seeds.PROJECTION_SHEET_YEARS), "unknown year")
        .when(F.col("_years").isNull(), "superseded header")
        .when(F.col("_count").isNull(), "bad number"))
    tagged = stage_once(st.spark, f"{st.stage_dir}/projection_cells", lambda: cells_tagged.select(
        "sheet", "row_no", "header", "country", "religion_name", "iso3", "_count", "_years", "reason"))
    cand = tagged.where(F.col("reason").isNull()).withColumn("year", F.explode("_years"))
    best = st.written(winners(cand, ["iso3", "religion_name", "year"], ["sheet", "row_no"],
                              ["sheet", "row_no", "header", "_count"]), "projections")
    won = best.select("sheet", "row_no", "header").distinct().withColumn("_won", F.lit(True))
    final = (tagged.join(won, ["sheet", "row_no", "header"], "left")
             .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                         .when(F.col("_won").isNull(), "superseded")))
    dim_country = add_countries(
        st, meta.join(best.select("iso3").distinct(), "iso3").withColumn("_o", F.lit(0)), ["_o"])
    years = _known_years(st)
    batch = (best.join(years, "year", "left")
             .select("iso3", "religion_name", "year", F.col("_count").alias("affiliated_count"),
                     F.lit(None).cast("decimal(6,3)").alias("affiliated_pct_country"),
                     F.coalesce(F.col("_year_proj"), F.col("year").isin(*seeds.PROJECTION_YEARS)).alias("is_projection")))
    batch = population_rows(st, batch, seeds.SRC_PROJECTIONS)
    fact = _merge_population(st, batch, seeds.SRC_PROJECTIONS, {"affiliated_count": OVERWRITE,
                                                                 "affiliated_pct_country": OVERWRITE})
    dim_year = add_years(st, batch.select("year"))
    unmatched = (final.where(F.col("reason") == "unknown country")
                 .groupBy(F.col("country").alias("entity"))
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("load_wide_projections").alias("job"), "entity",
                         F.lit(None).cast("string").alias("code"), "rows"))
    return StepOutput({population_part(seeds.SRC_PROJECTIONS): fact, "dim_year": dim_year, "dim_country": dim_country},
                      batch.select("iso3", "religion_name", "year", "affiliated_count", "source", "is_projection"),
                      tag_report(final, "load_wide_projections"), {"unmatched": unmatched})


# -- load_entity_metadata ---------------------------------------------------------------

def _metadata_records(pages: DataFrame) -> DataFrame:
    recs = flatten_pages(pages, COUNTRY_RECORD, ["page_id", "fetched_at"])
    recs = recs.select(
        "page_id", "fetched_at", "pos",
        blank_to_null(F.col("id")).alias("iso3"),
        blank_to_null(F.col("iso2Code")).alias("iso2"),
        blank_to_null(F.col("name")).alias("country_name"),
        blank_to_null(F.col("region.value")).alias("region"),
        F.col("region.id").alias("_region_id"),
        blank_to_null(F.col("incomeLevel.value")).alias("wb_income_group"),
    ).withColumn("reason", F.when(F.col("_region_id").eqNullSafe(F.lit("NA")), "aggregate row")
                 .when(F.col("iso3").isNull(), "no code"))
    return recs


def metadata_latest(recs: DataFrame) -> DataFrame:
    """Per country code, the attributes a type-1 update keeps after all pages.

    Pages apply in fetch order, then page id, then position: iso2 and income
    group take the latest value even when NULL, region the latest non-NULL
    value, and the name is the first one seen.
    """
    ok = recs.where(F.col("reason").isNull())
    order = F.struct("fetched_at", "page_id", "pos")
    return ok.groupBy("iso3").agg(
        F.max_by("iso2", order).alias("iso2"),
        F.max_by("wb_income_group", order).alias("wb_income_group"),
        F.max_by("region", F.when(F.col("region").isNotNull(), order)).alias("region"),
        F.min_by("country_name", F.when(F.col("country_name").isNotNull(), order)).alias("country_name"),
    )


def country_metadata(raw: LandedInputs) -> DataFrame:
    """The landed country metadata: one row per country code with its latest attributes."""
    return metadata_latest(_metadata_records(raw.table("country_pages")))


def load_entity_metadata(st: LoadState) -> StepOutput:
    """Country metadata pages into dim_country with a type-1 update policy."""
    pages = st.raw.table("country_pages")
    recs = _metadata_records(pages)
    latest = metadata_latest(recs)
    incoming = (latest.withColumn("country_id", surrogate_id("iso3"))
                .withColumn("created_at", st.stamp)
                .withColumn("sub_region", F.lit(None).cast("string")))
    incoming = conform(incoming, DIM_COUNTRY)
    dim = merge(st.t("dim_country"), incoming, ["iso3"],
                {"iso2": OVERWRITE, "wb_income_group": OVERWRITE, "region": COALESCE})
    batch = dim.join(latest.select("iso3"), "iso3", "left_semi").select(
        "iso3", "iso2", "country_name", "region", "wb_income_group")
    bad_pages = pages_without_records(pages, COUNTRY_RECORD).select(F.lit("no records").alias("reason"))
    report = union_all([tag_report(recs, "load_entity_metadata"),
                        tag_report(bad_pages, "load_entity_metadata")])
    return StepOutput({"dim_country": dim}, batch, report)


# -- load_indicators ----------------------------------------------------------------------

def indicator_records(pages: DataFrame) -> DataFrame:
    """One row per record of the landed indicator pages: raw country code, year and value.

    A page without records gives one row without a position ``pos``.
    """
    return flatten_pages(pages, INDICATOR_RECORD, ["page_id", "indicator", "fetched_at"], outer=True).select(
        "page_id", "indicator", "fetched_at", "pos", F.col("country.id").alias("country_code"),
        year_of(F.col("date")).alias("year"), nan_to_null(F.col("value")).alias("value"))


def _media_decimal(value: Column, column: str) -> Column:
    return to_decimal(value, 6 if column == "internet_pct" else 7, 2)


def latest_indicators(records: DataFrame) -> DataFrame:
    """Per raw country code and year, each indicator's latest value that fits, with its place in the fetch order.

    Counts of records go with it, so that a load report need not parse the pages again: ``n_`` with such a value,
    ``large_`` with a value that does not fit its column, ``n_null`` without a value, ``n_empty`` pages without records.
    Records without a year, or of no known indicator, have groups too.
    """
    order = F.struct("fetched_at", "page_id", "value")
    aggs = [F.count_if(F.col("pos").isNull()).alias("n_empty"),
            F.count_if(F.col("pos").isNotNull() & F.col("value").isNull()).alias("n_null"),
            F.count_if(F.col("value").isNotNull() & ~F.col("indicator").isin(*seeds.INDICATORS)).alias("n_other")]
    for code, col in seeds.INDICATORS.items():
        mine = (F.col("indicator") == code) & F.col("value").isNotNull()
        fits = _media_decimal(F.col("value"), col).isNotNull()
        aggs += [F.max(F.when(mine & fits, order)).alias(col), F.count_if(mine & fits).alias(f"n_{col}"),
                 F.count_if(mine & ~fits).alias(f"large_{col}"),
                 F.max(F.when(mine & ~fits, F.col("value"))).alias(f"largest_{col}")]
    return records.groupBy("country_code", "year").agg(*aggs)


def stage_indicator_wide(st: LoadState) -> DataFrame:
    """Wide indicator table keyed by the raw country code and year.

    Each indicator column is the latest-fetched non-null value with its fetch
    order, so codes that resolve to the same country can be reduced again.
    """
    return stage_once(st.spark, f"{st.stage_dir}/indicator_wide",
                      lambda: latest_indicators(indicator_records(st.raw.table("indicator_pages"))))


def media_tables(st: LoadState, wide: DataFrame, known: Warehouse | None = None) -> tuple[dict[str, DataFrame],
                                                                                       DataFrame]:
    """The media fact and the year dimension after merging a wide indicator table, and the merged rows.

    Countries are those of ``known``, by default those of the star itself.
    """
    known = known or st.star
    resolved = resolve_code(wide, F.col("country_code"), known.table("dim_country"), known.rows("dim_country"))
    ok = resolved.where(F.col("iso3").isNotNull() & F.col("year").isNotNull())
    per_key = ok.groupBy("iso3", "year").agg(*[F.max(c).alias(c) for c in seeds.INDICATORS.values()])
    batch = per_key.select(
        "iso3", "year",
        *[_media_decimal(F.col(f"{c}.value"), c).alias(c) for c in seeds.INDICATORS.values()])
    batch = batch.where(F.coalesce(*MEDIA_COLUMNS).isNotNull())
    batch = (batch.withColumn("source", F.lit(seeds.SRC_MEDIA))
             .withColumn("country_id", surrogate_id("iso3")).withColumn("year_id", surrogate_id("year"))
             .withColumn("media_id", surrogate_id("iso3", "year", "source")).withColumn("loaded_at", st.stamp))
    batch = conform(batch, FACT_MEDIA)
    fact = merge(st.t("fact_media_penetration"), batch, list(FACT_MEDIA.natural_key),
                 {c: COALESCE for c in MEDIA_COLUMNS}, {"loaded_at": st.stamp})
    return {"fact_media_penetration": fact, "dim_year": add_years(st, batch.select("year"), F.lit(False))}, batch


def load_indicators(st: LoadState) -> StepOutput:
    """Four media indicators, one row per country and year, merged by coalescing."""
    wide = stage_indicator_wide(st)
    tables, batch = media_tables(st, wide)
    known = st.written(resolve_code(wide, F.col("country_code"), st.t("dim_country"), st.rows("dim_country")),
                       "indicator_countries")
    each = known.select("iso3", "year", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("n"), F.col(f"large_{c}").alias("large"),
                 F.col(f"largest_{c}").alias("largest")) for c in seeds.INDICATORS.values()])))
    each = each.withColumn("reason", F.when(F.col("year").isNull(), "bad year")
                           .when(F.col("iso3").isNull(), "unknown country"))
    best = (each.where(F.col("reason").isNull() & (F.col("n") > 0)).groupBy("iso3", "year", "column")
            .agg(F.sum("n").alias("_n")))
    large = each.where(F.col("reason").isNull() & (F.col("large") > 0)).withColumn("reason", F.lit(TOO_LARGE))
    report = _report(
        "load_indicators", _chosen(best), _outcomes(each, (
            F.coalesce("reason", F.lit(TOO_LARGE)),
            F.col("large") + F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(0))),
        _outcomes(known, ("null value", F.col("n_null")), ("no records", F.col("n_empty")),
                  ("unknown indicator", F.col("n_other"))))
    misfits = large.select(F.lit("fact_media_penetration").alias("table_name"), F.col("column").alias("column_name"),
                           "iso3", "year", F.col("largest").cast("string").alias("value"), F.col("large").alias("rows"))
    return StepOutput(tables, batch.select("iso3", "year", *MEDIA_COLUMNS, "source"), report, {"misfits": misfits})


# -- share sheets -------------------------------------------------------------------------

# Kinds of share sheets: the share columns of each and their categories.
SHEET_SHARES = {
    **{kind: {column: category} for kind, (column, category) in seeds.SINGLE_SHEETS.items()},
    "aggregate": {"any_religion": seeds.ANY_RELIGION[0]},
    "multi": seeds.MULTI_SHEET_COLUMNS,
}


def stage_share_cells(st: LoadState) -> DataFrame:
    """What the share sheets say: one row per kind, entity, code, year and category as found.

    ``first`` and ``last`` are the earliest and latest line with a share that fits.  ``n`` counts such lines,
    ``n_null`` those without a share and ``n_large`` those with one that does not fit, of which ``largest`` is one.
    All loads and reports of share sheets read this table; the sheets themselves are read once.
    """
    def build() -> DataFrame:
        kind = _file_kind(F.col("file_name"))
        cells = F.coalesce(*[
            F.when(kind == name, F.array(*[F.struct(F.lit(category).alias("religion_name"),
                                                    nan_to_null(F.col(column)).alias("share"))
                                           for column, category in columns.items()]))
            for name, columns in SHEET_SHARES.items()])
        lines = st.raw.table("share_sheets").select(
            kind.alias("kind"), "entity", "code", year_of(F.col("year")).alias("year"), *ORDER_LINE, F.inline(cells))
        share, line = F.col("share"), F.struct(*ORDER_LINE, "share")
        good, large = share.isNotNull() & _fits_share(share), ~_fits_share(share)
        return lines.groupBy("kind", "entity", "code", "year", "religion_name").agg(
            F.min(F.when(good, line)).alias("first"), F.max(F.when(good, line)).alias("last"),
            F.count_if(good).alias("n"), F.count_if(share.isNull()).alias("n_null"),
            F.count_if(large).alias("n_large"), F.max(F.when(large, share)).alias("largest"))

    return stage_once(st.spark, f"{st.stage_dir}/share_cells", build)


def _unmatched_lines(cells: DataFrame, job: str) -> DataFrame:
    """Sheet lines per entity and code as found that the job skipped for want of a country.

    Total and world lines are left out on purpose and do not count.
    """
    total = (F.coalesce(F.lower(strip_edges("entity")), F.lit("")).isin("total", "world")
             | F.coalesce(F.upper(strip_edges("code")), F.lit("")).isin("OWID_WRL"))
    # A line of a multi-category sheet has a cell for each category; the first one stands for the line.
    one = (F.col("kind") != "multi") | (F.col("religion_name") == next(iter(seeds.MULTI_SHEET_COLUMNS.values())))
    lines = cells.where(F.col("reason").isin("bad code", "unknown country") & ~total & one)
    return (lines.groupBy("entity", "code").agg(F.sum(_all_lines()).alias("rows"))
            .select(F.lit(job).alias("job"), "entity", "code", "rows"))


def _all_lines() -> Column:
    return F.col("n") + F.col("n_null") + F.col("n_large")


def _cell_outcomes(cells: DataFrame) -> DataFrame:
    """Report rows of all skipped lines among cells with a ``reason``, NULL where nothing but the share may be wrong."""
    reason = F.col("reason")
    return _outcomes(cells, (reason, F.when(reason.isNotNull(), _all_lines()).otherwise(0)),
                     (F.lit("null share"), F.when(reason.isNull(), F.col("n_null")).otherwise(0)),
                     (F.lit(TOO_LARGE), F.when(reason.isNull(), F.col("n_large")).otherwise(0)))


def _cell_misfits(cells: DataFrame) -> DataFrame:
    large = cells.where(F.col("reason").isNull() & (F.col("n_large") > 0)).withColumn("reason", F.lit(TOO_LARGE))
    return _misfits(large, "fact_religious_population", "affiliated_pct_country", F.col("largest"), F.col("n_large"))


def stage_share_wide(st: LoadState) -> DataFrame:
    """Wide share table of the single-category sheets keyed by code and year.

    Each category column holds the winning line (latest landed, then file,
    then line) with its share and entity, so codes resolving to the same
    country can be reduced again after resolution.
    """
    def build() -> DataFrame:
        cells = stage_share_cells(st).withColumn("_code", normalise_code(F.col("code")))
        line = F.struct(*[F.col(f"last.{c}").alias(c) for c in ORDER_LINE], F.col("last.share").alias("share"), "entity")
        aggs = []
        for kind in seeds.SINGLE_SHEETS:
            valid = (F.col("kind") == kind) & (F.col("n") > 0)
            aggs += [F.max(F.when(valid, line)).alias(kind),
                     F.sum(F.when(valid, F.col("n")).otherwise(0)).alias(f"n_{kind}")]
        return (cells.where(F.col("kind").isin(*seeds.SINGLE_SHEETS) & F.col("_code").isNotNull()
                            & (F.length("_code") <= 3) & F.col("year").isNotNull())
                .groupBy(F.col("_code").alias("code"), "year").agg(*aggs))

    return stage_once(st.spark, f"{st.stage_dir}/share_wide", build)


def single_sheet_shares(st: LoadState) -> DataFrame:
    """Shares of the single-category sheets: code, year, category, winning line ``w`` and number of lines ``n``."""
    paired = stage_share_wide(st).select("code", "year", *[
        F.struct(F.col(k).alias("w"), F.col(f"n_{k}").alias("n")).alias(k) for k in seeds.SINGLE_SHEETS])
    return (unpivot_columns(paired, ["code", "year"], {kind: cat for kind, (_, cat) in seeds.SINGLE_SHEETS.items()},
                            value_name="p", label_name="religion_name")
            .select("code", "year", "religion_name", F.col("p.w").alias("w"), F.col("p.n").alias("n"))
            .where(F.col("w").isNotNull()))


def aggregate_sheet_shares(st: LoadState) -> DataFrame:
    """Shares of the aggregate sheets in the same form, from a CSV stage that people can read and correct too."""
    def build() -> DataFrame:
        cells = stage_share_cells(st).withColumn("_code", normalise_code(F.col("code"))).where(
            (F.col("kind") == "aggregate") & (F.length("_code") <= 3) & F.col("year").isNotNull() & (F.col("n") > 0))
        best = cells.groupBy("_code", "year").agg(F.max(F.struct("last", "entity")).alias("w"), F.sum("n").alias("n"))
        return best.select(F.col("_code").alias("code"), "year", "w.last.*", "w.entity", "n")

    sheet = stage_csv(st.spark, f"{st.stage_dir}/aggregate_shares", build)
    return sheet.select("code", "year", F.lit(seeds.ANY_RELIGION[0]).alias("religion_name"),
                        F.struct(*ORDER_LINE, "share", "entity").alias("w"), "n")


def stage_population(st: LoadState) -> DataFrame:
    """Per entity and year, the latest line with a population and the numbers of lines with (``n``) and without one."""
    def build() -> DataFrame:
        lines = st.raw.table("population_rows").select(
            strip_edges("entity").alias("_entity"), year_of(F.col("year")).alias("year"),
            parse_number(F.col("population"), integral=True).alias("_pop"), *ORDER_LINE)
        good = F.col("_pop").isNotNull() & F.col("year").isNotNull()
        return lines.groupBy("_entity", "year").agg(
            F.max(F.when(good, F.struct(*ORDER_LINE, "_pop"))).alias("w"), F.count_if(good).alias("n"),
            F.count_if(~good).alias("n_bad"))

    return stage_once(st.spark, f"{st.stage_dir}/population", build)


def load_shares(st: LoadState, job: str, choices: dict[str, Callable[[], DataFrame]]) -> StepOutput:
    """Country shares with derived counts and totals, from the first of ``choices`` that has any.

    ``choices`` are relations by the kinds of their sheets, separated by spaces.
    """
    kinds, long = first_available(choices)
    dim = st.t("dim_country")
    long = resolve_code(long, F.col("code"), dim, st.rows("dim_country"), out="_iso3")
    long = long.withColumn("iso3", F.coalesce(F.col("_iso3"),
                                              F.when(F.col("code").rlike("^[A-Z]{3}$"), F.col("code"))))
    created = long.where(F.col("_iso3").isNull() & F.col("iso3").isNotNull())
    dim_country = add_countries(
        st, created.select("iso3", strip_edges(F.col("w.entity")).alias("country_name"),
                           F.col("w.landed_at").alias("landed_at"), F.col("w.file_name").alias("file_name"),
                           F.col("w.line_no").alias("line_no")),
        ORDER_LINE)
    best = (long.where(F.col("iso3").isNotNull()).groupBy("iso3", "religion_name", "year")
            .agg(F.max("w").alias("w"), F.sum("n").alias("_n")))
    pop = stage_population(st)
    joined = st.written(best.withColumn("_entity", strip_edges(F.col("w.entity"))).join(
        pop.where("n > 0").select("_entity", "year", F.col("w._pop").alias("_pop")), ["_entity", "year"], "left"), job)
    batch = joined.join(_known_years(st), "year", "left").select(
        "iso3", "religion_name", "year",
        share_to_count(F.col("_pop"), F.col("w.share")).alias("affiliated_count"),
        to_decimal("w.share", 6, 3).alias("affiliated_pct_country"),
        F.col("_pop").alias("country_total_pop"),
        F.coalesce(F.col("_year_proj"), F.col("year").isin(*seeds.PROJECTION_YEARS)).alias("is_projection"))
    batch = population_rows(st, batch, seeds.SRC_SHARES)
    fact = _merge_population(st, batch, seeds.SRC_SHARES, {"affiliated_pct_country": OVERWRITE,
                                                            "affiliated_count": COALESCE,
                                                            "country_total_pop": COALESCE})
    tables = {population_part(seeds.SRC_SHARES): fact, "dim_country": dim_country,
              "dim_year": add_years(st, batch.select("year"))}
    if "aggregate" in kinds:
        tables["dim_religion"] = add_any_religion(st)

    code = normalise_code(F.col("code"))
    cells = resolve_code(stage_share_cells(st).where(F.col("kind").isin(*kinds.split())), code, dim,
                         st.rows("dim_country"))
    cells = cells.withColumn("iso3", F.coalesce("iso3", F.when(code.rlike("^[A-Z]{3}$"), code))).withColumn(
        "reason", F.when(code.isNull() | (F.length(code) > 3), "bad code").when(F.col("iso3").isNull(), "unknown country")
        .when(F.col("year").isNull(), "bad year"))
    used = joined.where(F.col("_pop").isNotNull()).select("_entity", "year").distinct().withColumn("_used", F.lit(True))
    people = pop.join(used, ["_entity", "year"], "left")
    report = _report(
        job, _chosen(joined), _cell_outcomes(cells),
        _outcomes(people, (None, F.when(F.col("_used"), 1).otherwise(0)),
                  (F.when(F.col("_used"), "superseded").otherwise("no share"),
                   F.when(F.col("_used"), F.col("n") - 1).otherwise(F.col("n"))),
                  ("bad number", F.col("n_bad"))))
    out = batch.select("iso3", "religion_name", "year", "affiliated_count", "affiliated_pct_country",
                       "country_total_pop", "source")
    return StepOutput(tables, out, report, {"unmatched": _unmatched_lines(cells, job), "misfits": _cell_misfits(cells)})


def load_shares_with_population(st: LoadState) -> StepOutput:
    """Country shares of three categories with derived counts and totals.

    A landing without sheets of single categories loads the share of any religion from the aggregate sheets.
    """
    return load_shares(st, "load_shares_with_population", {
        " ".join(seeds.SINGLE_SHEETS): lambda: single_sheet_shares(st), "aggregate": lambda: aggregate_sheet_shares(st)})


# -- load_country_seed ------------------------------------------------------------------

def load_country_seed(st: LoadState) -> StepOutput:
    """Per-country published counts and percents for the seed source."""
    src = st.raw.in_input_order("published_figures").where(F.col("figure_set") == "country_figures")
    rows = src.withColumn("religion_name", _category(F.col("category"))).withColumn("iso3", F.col("code"))
    rows = rows.withColumn("reason", F.when(F.col("religion_name").isNull(), "unknown category")
                           .when(F.col("iso3").isNull(), "no code")
                           .when(~_fits_share(F.col("pct")), TOO_LARGE))
    rows = st.written(rows, "country_figures")
    ok = rows.where(F.col("reason").isNull())
    dim_country = add_countries(
        st, ok.select("iso3", F.col("entity_name").alias("country_name"), F.lit(None).cast("string").alias("region"),
                      "_file", "_row"), ["_file", "_row"])
    best = winners(ok, ["iso3", "religion_name", "year"], ["_file", "_row"], ["count_millions", "pct"],
                   latest=True, count_as="_n")
    count = millions_to_count(F.col("count_millions"))
    batch = best.select(
        "iso3", "religion_name", "year",
        F.when(count != 0, count).alias("affiliated_count"),
        to_decimal("pct", 6, 2).cast("decimal(6,3)").alias("affiliated_pct_country"),
        (F.col("year") == 2050).alias("is_projection"))
    batch = population_rows(st, batch, seeds.SRC_SEED)
    fact = _merge_population(st, batch, seeds.SRC_SEED, {"affiliated_pct_country": OVERWRITE,
                                                          "affiliated_count": COALESCE})
    dim_year = add_years(st, batch.select("year"), F.col("year") == 2050)
    report = _report("load_country_seed", _skipped(rows), _chosen(best))
    out = batch.select("iso3", "religion_name", "year", "affiliated_count", "affiliated_pct_country", "source",
                       "is_projection")
    return StepOutput({population_part(seeds.SRC_SEED): fact, "dim_country": dim_country, "dim_year": dim_year},
                      out, report, {"misfits": _published_misfits(rows)})


# -- load_aggregate_share ----------------------------------------------------------------

def add_any_religion(st: LoadState) -> DataFrame:
    """dim_religion with the roll-up category."""
    rel = st.spark.createDataFrame([seeds.ANY_RELIGION], "religion_name string, religion_family string, "
                                   "propagation_model string, has_conversion_mandate boolean")
    rel = rel.withColumn("religion_id", surrogate_id("religion_name")).withColumn("_o", F.lit(0))
    dim_rel, _ = ensure_members(st.t("dim_religion"), rel, "religion_name", ["_o"],
                                ["religion_id", "religion_family", "propagation_model", "has_conversion_mandate"],
                                {"created_at": st.stamp})
    return dim_rel


def load_aggregate_share(st: LoadState) -> StepOutput:
    """Share of population with any religion, as the roll-up category."""
    cells = stage_share_cells(st).where(F.col("kind") == "aggregate").withColumn("iso3", normalise_code(F.col("code")))
    cells = cells.withColumn(
        "reason",
        F.when(F.col("iso3").isNull() | ~F.col("iso3").rlike("^[A-Z]{3}$"), "bad code")
        .when(F.col("year").isNull(), "bad year"))
    ok = cells.where(F.col("reason").isNull() & (F.col("n") > 0))
    dim_country = add_countries(st, ok.select("iso3", strip_edges("entity").alias("country_name"), "first.*"), ORDER_LINE)
    best = st.written(ok.groupBy("iso3", "year").agg(F.max("last").alias("w"), F.sum("n").alias("_n")),
                      "aggregate_winners")
    years = _known_years(st)
    batch = best.join(years, "year", "left").select(
        "iso3", F.lit(seeds.ANY_RELIGION[0]).alias("religion_name"), "year",
        to_decimal("w.share", 6, 2).cast("decimal(6,3)").alias("affiliated_pct_country"),
        F.coalesce(F.col("_year_proj"), F.col("year").isin(*seeds.PROJECTION_YEARS)).alias("is_projection"))
    batch = population_rows(st, batch, seeds.SRC_AGGREGATE)
    fact = _merge_population(st, batch, seeds.SRC_AGGREGATE, {"affiliated_pct_country": OVERWRITE})
    dim_year = add_years(st, batch.select("year"))
    report = _report("load_aggregate_share", _chosen(best), _cell_outcomes(cells))
    out = batch.select("iso3", "religion_name", "year", "affiliated_pct_country", "source")
    return StepOutput({population_part(seeds.SRC_AGGREGATE): fact, "dim_country": dim_country, "dim_year": dim_year,
                       "dim_religion": add_any_religion(st)}, out, report,
                      {"unmatched": _unmatched_lines(cells, "load_aggregate_share"), "misfits": _cell_misfits(cells)})


# -- load_regional_backfill ---------------------------------------------------------------

def _inserted(first: DataFrame, inserted: DataFrame) -> DataFrame:
    """Report rows of winners that are loaded only if their key is new."""
    key = ["iso3", "religion_name", "year"]
    new = inserted.select(*key).withColumn("_new", F.lit(True))
    each = first.select(*key, "_n").join(new, key, "left")
    return _outcomes(each, (F.when(F.col("_new").isNull(), "already loaded"), 1), ("superseded", F.col("_n") - 1))


def load_regional_backfill(st: LoadState) -> StepOutput:
    """Historical regional Christian counts, inserted only where no row exists."""
    src = st.raw.in_input_order("published_figures").where(F.col("figure_set") == "regional_backfill")
    dim = st.t("dim_country")
    rows = resolve_name(src, F.col("entity_name"), dim, st.rows("dim_country"), out="_by_name",
                        fold_case=False)
    known_codes = small_side(dim.select(F.col("iso3").alias("_code_known")), st.rows("dim_country"))
    rows = rows.join(known_codes, F.col("code") == F.col("_code_known"), "left")
    rows = rows.withColumn("iso3", F.coalesce("_by_name", "_code_known", "code"))
    rows = st.written(rows.withColumn("reason", F.when(~_fits_share(F.col("pct")), TOO_LARGE)), "regional_figures")
    ok = rows.where(F.col("reason").isNull())
    created = ok.where(F.col("_by_name").isNull() & F.col("_code_known").isNull())
    dim_country = add_countries(
        st, created.select("iso3", F.col("entity_name").alias("country_name"),
                           F.col("entity_name").alias("region"), "_file", "_row"), ["_file", "_row"])
    first = winners(ok.withColumn("religion_name", F.lit("Christianity")),
                    ["iso3", "religion_name", "year"], ["_file", "_row"], ["count_millions", "pct"],
                    latest=False, count_as="_n")
    batch = first.select("iso3", "religion_name", "year",
                         millions_to_count(F.col("count_millions")).alias("affiliated_count"),
                         to_decimal("pct", 6, 3).alias("affiliated_pct_country"),
                         F.col("year").isin(*seeds.PROJECTION_YEARS).alias("is_projection"))
    batch = population_rows(st, batch, seeds.SRC_KEY)
    fact, inserted = _append_population(st, batch, seeds.SRC_KEY)
    dim_year = add_years(st, batch.select("year"))
    report = _report("load_regional_backfill", _skipped(rows), _inserted(first, inserted))
    out = inserted.select("iso3", "religion_name", "year", "affiliated_count", "affiliated_pct_country", "source")
    return StepOutput({population_part(seeds.SRC_KEY): fact, "dim_country": dim_country, "dim_year": dim_year},
                      out, report, {"misfits": _published_misfits(rows)})


# -- load_multi_category ------------------------------------------------------------------

def load_multi_category(st: LoadState) -> StepOutput:
    """Seven-category shares for 2010 and 2050, inserted only for new keys."""
    cells = stage_share_cells(st).where(F.col("kind") == "multi").withColumn("iso3", normalise_code(F.col("code")))
    cells = cells.withColumn(
        "reason",
        F.when(F.col("iso3").isNull() | (F.length("iso3") != 3), "bad code")
        .when(~F.coalesce(F.col("year").isin(2010, 2050), F.lit(False)), "other year"))
    ok = cells.where(F.col("reason").isNull() & (F.col("n") > 0))
    dim_country = add_countries(st, ok.select("iso3", strip_edges("entity").alias("country_name"), "first.*"), ORDER_LINE)
    first = st.written(ok.groupBy("iso3", "religion_name", "year").agg(F.min("first").alias("w"), F.sum("n").alias("_n")),
                       "multi_winners")
    years = _known_years(st)
    batch = first.join(years, "year", "left").select(
        "iso3", "religion_name", "year",
        F.lit(None).cast("bigint").alias("affiliated_count"),
        to_decimal("w.share", 6, 3).alias("affiliated_pct_country"),
        F.coalesce(F.col("_year_proj"), F.col("year").isin(*seeds.PROJECTION_YEARS)).alias("is_projection"))
    batch = population_rows(st, batch, seeds.SRC_MULTI)
    fact, inserted = _append_population(st, batch, seeds.SRC_MULTI)
    dim_year = add_years(st, batch.select("year"))
    report = _report("load_multi_category", _cell_outcomes(cells), _inserted(first, inserted))
    out = inserted.select("iso3", "religion_name", "year", "affiliated_pct_country", "source")
    return StepOutput({population_part(seeds.SRC_MULTI): fact, "dim_country": dim_country, "dim_year": dim_year}, out,
                      report, {"unmatched": _unmatched_lines(cells, "load_multi_category"),
                               "misfits": _cell_misfits(cells)})


# -- load_movement_estimates ----------------------------------------------------------------

def load_movement_estimates(st: LoadState) -> StepOutput:
    """Movement adherent estimates; every listed column is overwritten on rerun."""
    src = st.raw.table("movement_estimates")
    known = small_side(st.t("dim_country").select(F.col("iso3").alias("_known")), st.rows("dim_country"))
    rows = src.join(known, F.col("iso3") == F.col("_known"), "left")
    key = ["iso3", "year", "movement", "source"]
    payload = ["adherents", "pct_of_country_pop", "pct_of_christians", "notes"]
    large = ~_fits_share(F.col("pct_of_country_pop")) | ~_fits_share(F.col("pct_of_christians"))
    rows = rows.withColumn("reason", F.when(F.col("_known").isNull(), "unknown country").when(large, TOO_LARGE))
    rows = st.written(rows, "movements")
    ok = rows.where(F.col("reason").isNull())
    dedup = (ok.groupBy(*key).agg(F.max(F.struct(*payload)).alias("_p"), F.count(F.lit(1)).alias("_n"))
             .select(*key, *[F.col(f"_p.{c}").alias(c) for c in payload], "_n"))
    batch = dedup.select(
        "iso3", "year", "movement", "adherents",
        to_decimal("pct_of_country_pop", 6, 3).alias("pct_of_country_pop"),
        to_decimal("pct_of_christians", 6, 3).alias("pct_of_christians"), "source", "notes")
    batch = (batch.withColumn("country_id", surrogate_id("iso3")).withColumn("year_id", surrogate_id("year"))
             .withColumn("pent_id", surrogate_id(*key)).withColumn("loaded_at", st.stamp))
    batch = conform(batch, FACT_MOVEMENT)
    fact = merge(st.t("fact_pentecostal_growth"), batch, key, {c: OVERWRITE for c in payload},
                 {"loaded_at": st.stamp})
    dim_year = add_years(st, batch.select("year"))
    report = _report("load_movement_estimates", _skipped(rows), _outcomes(dedup, (None, 1), ("duplicate", F.col("_n") - 1)))
    misfits = union_all([_misfits(rows.where(~_fits_share(F.col(c))), "fact_pentecostal_growth", c, F.col(c))
                         for c in ("pct_of_country_pop", "pct_of_christians")])
    out = batch.select("iso3", "year", "movement", "adherents", "pct_of_country_pop", "pct_of_christians",
                       "source", "notes")
    return StepOutput({"fact_pentecostal_growth": fact, "dim_year": dim_year}, out, report, {"misfits": misfits})


# -- load_survey --------------------------------------------------------------------------

SURVEY_GROUP_KEY = ["source_file", "layout", "reason", "iso3", "year", "wave"]

# Answer code sets: (count column, role, codes).
SURVEY_CODE_SETS = (
    ("n_imp1", "importance", (1,)), ("n_imp2", "importance", (2,)),
    ("n_imp3", "importance", (3,)), ("n_imp4", "importance", (4,)),
    ("n_weekly", "attendance", (1,)), ("n_monthly", "attendance", (1, 2)),
    ("n_religious", "person", (1,)), ("n_atheist", "person", (3,)),
)

# Fact column <- (count column, valid-answer column); and which merge rule applies
# across files (last non-NULL in path order, or the first file's value).
SURVEY_PCTS = (
    ("pct_religion_very_important", "n_imp1", "n_imp_valid", "last"),
    ("pct_religion_rather_important", "n_imp2", "n_imp_valid", "first"),
    ("pct_religion_not_very", "n_imp3", "n_imp_valid", "first"),
    ("pct_religion_not_at_all", "n_imp4", "n_imp_valid", "first"),
    ("pct_attend_weekly", "n_weekly", "n_att_valid", "last"),
    ("pct_attend_monthly", "n_monthly", "n_att_valid", "first"),
    ("pct_self_religious", "n_religious", "n_person_valid", "last"),
    ("pct_convinced_atheist", "n_atheist", "n_person_valid", "last"),
)


def survey_tagged_rows(respondents: DataFrame, dim_country: DataFrame, dim_rows: int | None) -> DataFrame:
    """Respondent rows resolved to roles, copies removed, each tagged with a skip reason.

    Identical rows are collapsed after one shuffle on a well-spread key, keeping
    the number of copies for the report.  Copies are rare, so looking for them
    before the shuffle as well would only fill the memory of the tasks that
    read the rows, and spill.
    """
    roles = survey_roles(respondents)
    roles = roles.repartition("source_file", "row_in_file")
    return survey_reasons(roles.groupBy(*roles.columns).agg(F.count(F.lit(1)).alias("copies")), dim_country, dim_rows)


def survey_reasons(rows: DataFrame, dim_country: DataFrame, dim_rows: int | None) -> DataFrame:
    """Rows with roles matched to countries, each tagged with a skip reason."""
    country = recode(F.upper(strip_edges(F.col("country_raw"))), COUNTRY_ALIASES)
    known = small_side(dim_country.select(F.col("iso3").alias("_known")), dim_rows)
    tagged = (rows.withColumn("_country", F.when(F.length(country) > 0, country))
              .join(known, F.col("_country") == F.col("_known"), "left")
              .withColumn("reason", F.when(F.col("layout").isNull(), "unknown layout")
                          .when(F.col("_country").isNull(), "no country")
                          .when(F.col("year").isNull(), "no year")
                          .when(F.col("_known").isNull(), "unknown country"))
              .withColumn("iso3", F.when(F.col("reason").isNull(), F.col("_known")))
              .withColumn("wave", F.coalesce(F.col("wave_raw"), F.lit(0))))
    return tagged


def survey_file_groups(tagged: DataFrame, by: tuple[str, ...] = (), more: tuple[Column, ...] = ()) -> DataFrame:
    """Per file, layout, reason, country, year and wave: row and answer counts.

    One aggregation feeds the fact, the load report and the per-file report;
    its size is files x countries x waves, not respondents.  ``by`` are further
    keys and ``more`` further aggregates.
    """
    def cnt(cond: Column) -> Column:
        return F.count_if(cond)

    def wsum(cond: Column) -> Column:
        return F.sum(F.when(cond, F.coalesce(F.col("weight"), F.lit(0.0))).otherwise(F.lit(0.0)))

    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum("copies").alias("n_landed"),
            cnt(F.col("importance") > 0).alias("n_imp_valid"),
            cnt(F.col("attendance") > 0).alias("n_att_valid"),
            cnt(F.col("person") > 0).alias("n_person_valid"),
            wsum(F.col("importance") > 0).alias("w_imp_valid"),
            wsum(F.col("attendance") > 0).alias("w_att_valid"),
            wsum(F.col("person") > 0).alias("w_person_valid")]
    for name, role, codes in SURVEY_CODE_SETS:
        aggs.append(cnt(F.col(role).isin(*codes)).alias(name))
        aggs.append(wsum(F.col(role).isin(*codes)).alias("w" + name[1:]))
    return tagged.groupBy(*SURVEY_GROUP_KEY, *by).agg(*aggs, *more)


def survey_fact_from_groups(groups: DataFrame) -> DataFrame:
    """Per-file percentages merged across files in path order."""
    per_file = groups.where(F.col("reason").isNull()).groupBy("source_file", "iso3", "year", "wave").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_imp_valid", "n_att_valid", "n_person_valid",
                                       *[s[0] for s in SURVEY_CODE_SETS])])
    per_file = per_file.select(
        "source_file", "iso3", "year", "wave", F.col("n_rows").cast("int").alias("sample_size"),
        *[pct_half_up(F.col(num), F.col(den), 2).cast("decimal(5,2)").alias(col)
          for col, num, den, _ in SURVEY_PCTS])
    aggs = []
    for col, _, _, rule in SURVEY_PCTS:
        if rule == "last":
            aggs.append(F.max_by(col, F.when(F.col(col).isNotNull(), F.col("source_file"))).alias(col))
        else:
            aggs.append(F.min_by(col, F.col("source_file")).alias(col))
    aggs.append(F.min_by("sample_size", F.col("source_file")).alias("sample_size"))
    return per_file.groupBy("iso3", "year", "wave").agg(*aggs)


def survey_fact_rows(st_stamp: Column, merged: DataFrame) -> DataFrame:
    out = (merged.withColumn("source", F.lit(seeds.SRC_SURVEY))
           .withColumn("country_id", surrogate_id("iso3")).withColumn("year_id", surrogate_id("year"))
           .withColumn("wvs_id", surrogate_id("iso3", "year", "wave")).withColumn("loaded_at", st_stamp))
    return conform(out, FACT_SURVEY)


SURVEY_MERGE_POLICY = {c: (COALESCE if rule == "last" else "keep") for c, _, _, rule in SURVEY_PCTS}


def load_survey(st: LoadState) -> StepOutput:
    """Survey respondent rows into per-country, year and wave answer percentages."""
    tagged = survey_tagged_rows(st.raw.table("respondents"), st.t("dim_country"), st.rows("dim_country"))
    groups = stage_once(st.spark, f"{st.stage_dir}/survey_file_groups", lambda: survey_file_groups(tagged))
    batch = survey_fact_rows(st.stamp, survey_fact_from_groups(groups))
    fact = merge(st.t("fact_wvs_religiosity"), batch, list(FACT_SURVEY.natural_key), SURVEY_MERGE_POLICY,
                 {"loaded_at": st.stamp})
    dim_year = add_years(st, batch.select("year"), F.lit(False))
    report = _report("load_survey", _outcomes(groups, (F.col("reason"), F.col("n_rows")),
                                              ("duplicate", F.col("n_landed") - F.col("n_rows"))))
    out = batch.select("iso3", "year", "wave", *SURVEY_PCT_COLUMNS, "sample_size")
    return StepOutput({"fact_wvs_religiosity": fact, "dim_year": dim_year}, out, report,
                      {"survey_file_groups": groups})


JOBS = (
    ("load_dimensions", load_dimensions),
    ("load_key_figures", load_key_figures),
    ("load_wide_projections", load_wide_projections),
    ("load_entity_metadata", load_entity_metadata),
    ("load_indicators", load_indicators),
    ("load_shares_with_population", load_shares_with_population),
    ("load_country_seed", load_country_seed),
    ("load_aggregate_share", load_aggregate_share),
    ("load_regional_backfill", load_regional_backfill),
    ("load_multi_category", load_multi_category),
    ("load_movement_estimates", load_movement_estimates),
    ("load_survey", load_survey),
)
