"""Change between periods: any-religion shares across countries, and survey divergence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.classify import SURVEY_GROUPS, classify, classify_thresholds
from panelhouse.operators.aggregate import exact_median, mean_of, pivot_value, top_k
from panelhouse.plans.star import (
    CHRISTIANITY, ISLAM, UNAFFILIATED, analysis, any_religion_shares, survey, world_rows,
)
from panelhouse.plans.warehouse import Warehouse


@analysis
def global_distribution(wh: Warehouse) -> DataFrame:
    """Distribution of the any-religion share across countries in 2010 and 2020."""
    rows = any_religion_shares(wh).where(F.col("year").isin(2010, 2020))
    stats = rows.groupBy("year").agg(
        mean_of("affiliated_pct_country", 3, 2).alias("mean_pct"),
        F.min("affiliated_pct_country").alias("min_pct"),
        F.max("affiliated_pct_country").alias("max_pct"),
        F.countDistinct("iso3").alias("countries"))
    med = exact_median(rows, ["year"], "affiliated_pct_country", 2, "median_pct")
    out = stats.join(med, "year", "left")
    return out.select("year", "mean_pct", "min_pct", "max_pct", F.col("median_pct").cast("decimal(38,2)"),
                      "countries")


def _change_rows(wh: Warehouse) -> DataFrame:
    rows = any_religion_shares(wh)
    # Country name and region come from the dimension, one per iso3: grouping
    # on them keeps the groups and lets the aggregation run hash-based.
    per = rows.groupBy("iso3", "country_name", "region").agg(
        pivot_value("year", 2010, "affiliated_pct_country").alias("pct_2010"),
        pivot_value("year", 2020, "affiliated_pct_country").alias("pct_2020"))
    per = per.where(F.col("pct_2010").isNotNull() & F.col("pct_2020").isNotNull())
    change = F.col("pct_2020") - F.col("pct_2010")
    return per.withColumn("_change", change).withColumn(
        "direction", classify_thresholds([(change > 1, "Growing"), (change < -1, "Declining")], "Stable"))


@analysis
def change_by_country(wh: Warehouse) -> DataFrame:
    """Per country the any-religion share in 2010 and 2020, the change and its direction."""
    return _change_rows(wh).select("country_name", "iso3", "region", "pct_2010", "pct_2020",
                                   F.round("_change", 2).cast("decimal(38,2)").alias("change_pct"),
                                   "direction")


@analysis
def change_scorecard(wh: Warehouse) -> DataFrame:
    """Per region: countries growing, declining or stable, with mean shares and change."""
    rows = _change_rows(wh).withColumn("region", F.coalesce(F.col("region"), F.lit("Unknown")))
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        mean_of("pct_2010", 3, 2).alias("mean_2010"),
        mean_of("pct_2020", 3, 2).alias("mean_2020"),
        mean_of("_change", 3, 2).alias("mean_change"),
        F.count_if(F.col("direction") == "Growing").alias("growing"),
        F.count_if(F.col("direction") == "Declining").alias("declining"),
        F.count_if(F.col("direction") == "Stable").alias("stable"))


@analysis
def most_and_least(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k highest and k lowest any-religion shares of 2020 (iso3 breaks ties)."""
    rows = any_religion_shares(wh).where((F.col("year") == 2020) & F.col("affiliated_pct_country").isNotNull())
    cols = ["country_name", "iso3", "region", "affiliated_pct_country"]
    most = top_k(rows, [F.col("affiliated_pct_country").desc(), F.col("iso3")], k) \
        .select(F.lit("Most religious").alias("label"), *cols)
    least = top_k(rows, [F.col("affiliated_pct_country").asc(), F.col("iso3")], k) \
        .select(F.lit("Least religious").alias("label"), *cols)
    return most.unionByName(least)


@analysis
def major_category_trajectory(wh: Warehouse) -> DataFrame:
    """World count and mean stored percent of three major categories in five anchor years."""
    rows = world_rows(wh).where(F.col("religion_name").isin(CHRISTIANITY, ISLAM, UNAFFILIATED)
                                & F.col("year").isin(1910, 1970, 2010, 2020, 2050))
    return rows.groupBy("year", "religion_name", "is_projection").agg(
        F.sum("affiliated_count").cast("bigint").alias("total_count"),
        mean_of("affiliated_pct_country", 3, 1).alias("avg_pct"))


@analysis
def survey_divergence(wh: Warehouse, min_countries: int = 3) -> DataFrame:
    """Survey means per broad region group, year and wave, where enough countries answered."""
    rows = survey(wh).withColumn("region_group", classify(SURVEY_GROUPS))
    g = rows.groupBy("region_group", "year", "wave").agg(
        mean_of("pct_religion_very_important", 2, 1).alias("avg_very_important"),
        mean_of("pct_attend_weekly", 2, 1).alias("avg_weekly"),
        mean_of("pct_convinced_atheist", 2, 1).alias("avg_atheist"),
        F.countDistinct("iso3").alias("countries"))
    return g.where(F.col("countries") >= min_countries)
