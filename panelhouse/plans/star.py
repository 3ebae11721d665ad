"""Shared star relations and the entry form of every named analysis.

Each analysis is written against a built ``Warehouse`` and exposed as a
function of ``(spark, raw_dir)``: it opens (or builds once, then reuses) the
warehouse for those landed inputs and returns a lazy DataFrame.  Facts carry
their natural keys, so dimension attributes are added with broadcast joins
whose size is checked against the row counts recorded at write time.
"""

from __future__ import annotations

import functools
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.plans import seeds
from panelhouse.plans.warehouse import Warehouse, open_warehouse

WORLD = "WLD"
CHRISTIANITY = "Christianity"
ISLAM = "Islam"
UNAFFILIATED = "Unaffiliated"
ANY_RELIGION = seeds.ANY_RELIGION[0]
OTHER_RELIGION = "Other Religion"


def analysis(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Expose ``fn(warehouse, **params)`` as ``fn(spark, raw_dir, **params)``."""

    @functools.wraps(fn)
    def run(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
        return fn(open_warehouse(spark, raw_dir), **params)

    run.over = fn
    return run


def countries(wh: Warehouse) -> DataFrame:
    return wh.table("dim_country").select("iso3", "country_name", "region", "sub_region")


def population(wh: Warehouse) -> DataFrame:
    """Population facts with country, category and year attributes.

    Read from the denormalised table written at the end of the build, so a
    filter on ``source`` prunes partitions and no dimension join runs here.
    """
    return wh.analysis("population_wide")


def media(wh: Warehouse) -> DataFrame:
    """Media facts with country attributes."""
    return wh.analysis("media_wide")


def survey(wh: Warehouse) -> DataFrame:
    """Survey facts with country attributes."""
    return wh.analysis("survey_wide")


def source_is(*sources: str) -> Column:
    return F.col("source").isin(*sources)


def world_rows(wh: Warehouse) -> DataFrame:
    """Key-figure rows of the world entity."""
    return population(wh).where(source_is(seeds.SRC_KEY) & (F.col("iso3") == WORLD))


def christian_blocs(wh: Warehouse) -> DataFrame:
    """Christian key-figure and seed rows without the world entity."""
    return population(wh).where((F.col("religion_name") == CHRISTIANITY)
                                & source_is(seeds.SRC_KEY, seeds.SRC_SEED) & (F.col("iso3") != WORLD))


def any_religion_shares(wh: Warehouse) -> DataFrame:
    return population(wh).where(source_is(seeds.SRC_AGGREGATE) & (F.col("religion_name") == ANY_RELIGION))


def seed_rows(wh: Warehouse) -> DataFrame:
    return population(wh).where(source_is(seeds.SRC_SEED))
