"""Comparisons within the panel: between sources, between survey waves, and of affiliation with practice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelhouse.functions.classify import SURVEY_GROUPS, classify
from panelhouse.plans.loads import country_metadata, survey_tagged_rows
from panelhouse.plans.star import analysis, any_religion_shares, survey
from panelhouse.plans.warehouse import Warehouse
from panelhouse.sources.landed import LandedInputs


@analysis
def source_agreement(wh: Warehouse) -> DataFrame:
    """Where sources disagree about the same country, category and year: range and gap of percent and count.

    A gap is NULL unless two sources have a value.  The fact holds each source once per key.
    """
    pct, count = F.col("affiliated_pct_country"), F.col("affiliated_count")
    per = wh.table("fact_religious_population").groupBy("iso3", "religion_name", "year").agg(
        F.count("source").alias("sources"),
        F.min(pct).alias("min_pct"), F.max(pct).alias("max_pct"), F.count(pct).alias("_pcts"),
        F.min(count).alias("min_count"), F.max(count).alias("max_count"), F.count(count).alias("_counts"))
    return per.where("sources > 1").select(
        "iso3", "religion_name", "year", "sources", "min_pct", "max_pct",
        F.when(F.col("_pcts") > 1, F.col("max_pct") - F.col("min_pct")).alias("pct_gap"), "min_count", "max_count",
        F.when(F.col("_counts") > 1, F.col("max_count") - F.col("min_count")).alias("count_gap"))


@analysis
def affiliation_practice_gap(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Each country's any-religion share beside weekly attendance in its latest survey that asked for it."""
    latest = (survey(wh).where("pct_attend_weekly is not null").groupBy("iso3")
              .agg(F.max(F.struct("year", "wave", "pct_attend_weekly", "pct_religion_very_important")).alias("s")))
    shares = any_religion_shares(wh).where((F.col("year") == year) & F.col("affiliated_pct_country").isNotNull())
    return shares.select("iso3", "region", F.col("affiliated_pct_country").alias("affiliated_pct")).join(
        latest, "iso3").select(
        "iso3", "region", "affiliated_pct", F.col("s.year").alias("survey_year"), "s.wave",
        F.col("s.pct_attend_weekly").alias("weekly_pct"),
        F.col("s.pct_religion_very_important").alias("very_important_pct"),
        (F.col("affiliated_pct") - F.col("s.pct_attend_weekly")).alias("practice_gap"))


@analysis
def survey_change_by_country(wh: Warehouse) -> DataFrame:
    """Change of practice within each country from one survey wave to its next, in percentage points.

    The year with the largest sample stands for a wave, then the latest year.  Rows of an unknown wave are left out.
    """
    measures = {"very_important_change": "pct_religion_very_important", "weekly_change": "pct_attend_weekly",
                "atheist_change": "pct_convinced_atheist"}
    waves = (survey(wh).where("wave <> 0").groupBy("iso3", "wave")
             .agg(F.max(F.struct("sample_size", "year", *measures.values())).alias("s")))
    before = Window.partitionBy("iso3").orderBy("wave")
    pairs = (waves.withColumn("previous_wave", F.lag("wave").over(before)).withColumn("p", F.lag("s").over(before))
             .where("previous_wave is not null"))
    return pairs.select("iso3", "wave", "s.year", "previous_wave", F.col("p.year").alias("previous_year"),
                        *((F.col(f"s.{c}") - F.col(f"p.{c}")).alias(name) for name, c in measures.items()))


def survey_weighted_trend(spark: SparkSession, raw_dir: str, min_countries: int = 3) -> DataFrame:
    """Weighted answer shares per broad region group, year and wave, as plain means over countries.

    Respondents count if they have a year, a country of the landed country metadata and a finite weight above 0.
    Shares are taken within each country first, so the scale of a country's weights does not matter.
    """
    raw = LandedInputs(spark, raw_dir)
    regions = country_metadata(raw).select("iso3", "region")
    weight = F.col("weight")
    # NaN sorts above infinity.
    rows = survey_tagged_rows(raw.table("respondents"), regions, None).where(
        F.col("reason").isNull() & (weight > 0) & (weight < float("inf")))

    def share(role: str, code: int):
        def total(condition):
            return F.sum(F.when(condition, weight).otherwise(0.0))
        asked = total(F.col(role) > 0)
        return F.when(asked > 0, 100.0 * total(F.col(role) == code) / asked)

    shares = {"very_important_pct": share("importance", 1), "weekly_pct": share("attendance", 1),
              "atheist_pct": share("person", 3)}
    per_country = rows.groupBy("iso3", "year", "wave").agg(*(c.alias(name) for name, c in shares.items()))
    groups = per_country.join(regions, "iso3").withColumn("region_group", classify(SURVEY_GROUPS))
    # Each country has one row per year and wave.
    return groups.groupBy("region_group", "year", "wave").agg(
        *(F.avg(name).alias(name) for name in shares), F.count("iso3").alias("countries")).where(
        F.col("countries") >= min_countries)
