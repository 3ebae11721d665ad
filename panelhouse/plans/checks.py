"""Validation queries and post-load spot checks over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.classify import BLOC_GROUPS, VALIDATION_GROUPS, classify
from panelhouse.functions.numeric import per_unit
from panelhouse.operators.aggregate import rows_at_group_max, top_k, with_share_of_total
from panelhouse.operators.quality import union_all
from panelhouse.functions.text import match_any
from panelhouse.plans import seeds
from panelhouse.plans.star import (
    CHRISTIANITY, ISLAM, UNAFFILIATED, WORLD, analysis, any_religion_shares, countries, population,
    seed_rows, source_is, survey,
)
from panelhouse.plans.views import v_christianity_by_region, v_global_affiliation_trend, v_wvs_intensity_by_region
from panelhouse.plans.warehouse import Warehouse
from panelhouse.schema import MEDIA_COLUMNS, TABLE_ORDER

MILLION = 1_000_000

# Aggregate entities, categories and years checked against the published figures.
KEY_FIGURE_CODES = ("WLD", "SSA", "EUR", "XNA", "LAM")
KEY_FIGURE_YEARS = (1910, 2010, 2020, 2050)

# Countries and years whose stored indicators are checked.
COVERAGE_COUNTRIES = ("NGA", "GHA", "KEN", "ZAF", "ETH")
COVERAGE_YEARS = (1980, 1990, 2000, 2010, 2020)


@analysis
def check_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the seven warehouse tables (0 for an empty one)."""
    parts = [wh.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in TABLE_ORDER]
    return union_all(parts)


@analysis
def check_global_trend(wh: Warehouse) -> DataFrame:
    """The global affiliation view restricted to key-figure rows after its shares are computed."""
    return v_global_affiliation_trend.over(wh).where(F.col("source") == seeds.SRC_KEY)


@analysis
def check_regional_shift(wh: Warehouse) -> DataFrame:
    """The Christianity-by-region view restricted to key-figure rows after its shares are computed."""
    return v_christianity_by_region.over(wh).where(F.col("source") == seeds.SRC_KEY)


@analysis
def check_key_figures(wh: Warehouse) -> DataFrame:
    """Raw stored figures for five aggregate entities, three categories and four years."""
    rows = population(wh).where(F.col("iso3").isin(*KEY_FIGURE_CODES)
                                & F.col("religion_name").isin(CHRISTIANITY, ISLAM, UNAFFILIATED)
                                & F.col("year").isin(*KEY_FIGURE_YEARS))
    return rows.select("year", "iso3", "country_name", "religion_name", "affiliated_count",
                       "affiliated_pct_country", "source")


@analysis
def check_indicator_coverage(wh: Warehouse) -> DataFrame:
    """Raw stored media indicators for five countries in five years."""
    m = wh.table("fact_media_penetration").where(F.col("iso3").isin(*COVERAGE_COUNTRIES)
                                                 & F.col("year").isin(*COVERAGE_YEARS))
    return m.join(countries(wh), "iso3", "left").select("country_name", "iso3", "year", *MEDIA_COLUMNS)


@analysis
def check_nulls(wh: Warehouse) -> DataFrame:
    """Population rows lacking a count, and media rows with all four indicators missing."""
    pop = wh.table("fact_religious_population").agg(
        F.count_if(F.col("affiliated_count").isNull()).alias("null_rows"), F.count(F.lit(1)).alias("total_rows"))
    all_null = F.lit(True)
    for c in MEDIA_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    med = wh.table("fact_media_penetration").agg(F.count_if(all_null).alias("null_rows"),
                                                 F.count(F.lit(1)).alias("total_rows"))
    return (pop.select(F.lit("fact_religious_population").alias("table_name"), "null_rows", "total_rows")
            .unionByName(med.select(F.lit("fact_media_penetration").alias("table_name"), "null_rows", "total_rows")))


@analysis
def check_survey_intensity(wh: Warehouse) -> DataFrame:
    """The survey intensity view without the self-religious mean, columns renamed."""
    v = v_wvs_intensity_by_region.over(wh)
    return v.select("region", "year", "wave", F.col("avg_pct_very_important").alias("very_important"),
                    F.col("avg_pct_weekly_attendance").alias("weekly"), F.col("avg_pct_atheist").alias("atheist"),
                    F.col("country_count").alias("countries"))


@analysis
def check_migration(wh: Warehouse) -> DataFrame:
    """Christian count and share per year and region group from every source, world excluded."""
    rows = population(wh).where((F.col("religion_name") == CHRISTIANITY) & (F.col("iso3") != WORLD))
    rows = rows.withColumn("region_group", classify(VALIDATION_GROUPS))
    g = rows.groupBy("year", "region_group").agg(F.sum("affiliated_count").alias("christian_count"))
    g = with_share_of_total(g, "christian_count", ["year"], 1)
    return g.select("year", "region_group", F.col("christian_count").cast("bigint"), "share_pct")


@analysis
def check_joint_coverage(wh: Warehouse) -> DataFrame:
    """For African-region countries: media years, movement years and the media span, per name.

    Each fact is reduced to the output key before the join, so the join
    never multiplies media rows by movement rows.
    """
    africa = countries(wh).where(match_any(["region"], ["africa"])).select("iso3", "country_name")
    med = (wh.table("fact_media_penetration").join(africa, "iso3")
           .groupBy("country_name").agg(F.countDistinct("year").alias("media_years"),
                                        F.min("year").alias("first_media_year"),
                                        F.max("year").alias("last_media_year")))
    mov = (wh.table("fact_pentecostal_growth").join(africa, "iso3")
           .groupBy("country_name").agg(F.countDistinct("year").alias("movement_years")))
    out = med.where(F.col("media_years") > 0).join(mov, "country_name", "left")
    return out.select("country_name", "media_years",
                      F.coalesce(F.col("movement_years"), F.lit(0)).cast("bigint").alias("movement_years"),
                      "first_media_year", "last_media_year")


# -- spot checks run after each load -------------------------------------------------

@analysis
def spot_world_totals(wh: Warehouse, k: int = 10) -> DataFrame:
    """First world rows of any source by year, then count (NULL last)."""
    rows = wh.table("fact_religious_population").where(F.col("iso3") == WORLD)
    top = top_k(rows, [F.col("year").asc(), F.col("affiliated_count").desc_nulls_last(), F.col("religion_name"),
                       F.col("source")], k)
    return top.select("year", "religion_name", "affiliated_count", "affiliated_pct_country", "source")


@analysis
def spot_entity_indicators(wh: Warehouse, iso3: str = "NGA", k: int = 8) -> DataFrame:
    """First years of one country's media indicators."""
    rows = wh.table("fact_media_penetration").where(F.col("iso3") == iso3)
    return top_k(rows, [F.col("year").asc()], k).select("year", *MEDIA_COLUMNS)


@analysis
def spot_recent_survey(wh: Warehouse, k: int = 10) -> DataFrame:
    """Most recent survey rows with region and three percentages."""
    top = top_k(survey(wh), [F.col("year").desc(), F.col("iso3").asc(), F.col("wave").asc()], k)
    return top.select("iso3", "region", "year", "wave", "pct_religion_very_important", "pct_attend_weekly",
                      "pct_convinced_atheist")


def _top_counts(rows: DataFrame, k: int) -> DataFrame:
    return top_k(rows, [F.col("affiliated_count").desc_nulls_last(), F.col("iso3").asc()], k)


@analysis
def spot_top_derived_counts(wh: Warehouse, k: int = 10) -> DataFrame:
    """Largest derived Christian counts of 2010 from the share-with-population source."""
    rows = population(wh).where(source_is(seeds.SRC_SHARES) & (F.col("religion_name") == CHRISTIANITY)
                                & (F.col("year") == 2010))
    return _top_counts(rows, k).select("country_name", "iso3", "affiliated_count", "affiliated_pct_country",
                                       "country_total_pop")


@analysis
def spot_source_size(wh: Warehouse) -> DataFrame:
    """Distinct countries and rows of the share-with-population source."""
    rows = wh.table("fact_religious_population").where(source_is(seeds.SRC_SHARES))
    return rows.agg(F.countDistinct("iso3").alias("countries"), F.count(F.lit(1)).alias("rows"))


@analysis
def spot_top_seed_counts(wh: Warehouse, k: int = 10) -> DataFrame:
    """Largest seed Christian counts of 2010 with the category name."""
    rows = seed_rows(wh).where((F.col("religion_name") == CHRISTIANITY) & (F.col("year") == 2010))
    return _top_counts(rows, k).select("country_name", "iso3", "religion_name", "affiliated_count",
                                       "affiliated_pct_country")


@analysis
def spot_bloc_totals(wh: Warehouse) -> DataFrame:
    """Seed Christian totals per year for Africa, Europe and the rest."""
    rows = seed_rows(wh).where((F.col("religion_name") == CHRISTIANITY) & F.col("year").isin(2010, 2050))
    rows = rows.withColumn("bloc", classify(BLOC_GROUPS))
    return rows.groupBy("year", "bloc").agg(F.sum("affiliated_count").cast("bigint").alias("total"))


@analysis
def spot_lowest_shares(wh: Warehouse, k: int = 10) -> DataFrame:
    """Lowest any-religion country-year shares over all years."""
    rows = any_religion_shares(wh).where(F.col("affiliated_pct_country").isNotNull())
    top = top_k(rows, [F.col("affiliated_pct_country").asc(), F.col("iso3").asc(), F.col("year").asc()], k)
    return top.select("country_name", "iso3", "year", "affiliated_pct_country")


@analysis
def spot_rows_by_source(wh: Warehouse) -> DataFrame:
    """Distinct countries and rows for the seed and aggregate-share sources."""
    rows = wh.table("fact_religious_population").where(source_is(seeds.SRC_SEED, seeds.SRC_AGGREGATE))
    return rows.groupBy("source").agg(F.countDistinct("iso3").alias("countries"), F.count(F.lit(1)).alias("rows"))


@analysis
def spot_backfilled_history(wh: Warehouse) -> DataFrame:
    """Regional Christian key figures for 1910 and 1970 in millions, world excluded."""
    rows = population(wh).where(source_is(seeds.SRC_KEY) & (F.col("religion_name") == CHRISTIANITY)
                                & F.col("year").isin(1910, 1970) & (F.col("iso3") != WORLD))
    return rows.select("country_name", "iso3", "year",
                       per_unit(F.col("affiliated_count"), MILLION, 0).alias("millions"), "affiliated_pct_country")


@analysis
def spot_dominant_category(wh: Warehouse, k: int = 20) -> DataFrame:
    """Each country's largest category in the 2010 multi-category source, ties kept."""
    rows = population(wh).where(source_is(seeds.SRC_MULTI) & (F.col("year") == 2010))
    top = rows_at_group_max(rows, ["iso3"], "affiliated_pct_country")
    first = top_k(top, [F.col("country_name").asc(), F.col("religion_name").asc(), F.col("iso3").asc()], k)
    return first.select("country_name", "iso3", "religion_name", "affiliated_pct_country")
