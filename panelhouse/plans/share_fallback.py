"""Load population shares from the aggregate sheets, as for a landing without sheets of single categories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelhouse.plans import seeds
from panelhouse.plans.loads import LoadState, aggregate_sheet_shares, load_shares, population_part
from panelhouse.plans.warehouse import Warehouse, open_warehouse
from panelhouse.sources.landed import LandedInputs
from panelhouse.sources.staging import new_attempt


def with_aggregate_shares(wh: Warehouse, raw: LandedInputs) -> Warehouse:
    """The star as the load of shares finds it, with the shares of the aggregate sheets merged in; ``wh`` stays.

    The sheets' winning lines are kept as CSV in the build's stage folder, and later runs read them there.
    """
    star = wh.before("load_shares_with_population")
    st = LoadState(star, raw, datetime.now().replace(microsecond=0), wh.stage_dir)
    out = load_shares(st, "load_shares_from_aggregate", {"aggregate": lambda: aggregate_sheet_shares(st)})
    return star.with_tables(out.tables, new_attempt(f"{wh.root}/aggregate-shares"))


def load_shares_from_aggregate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shares, derived counts and totals per country and year from the aggregate sheets alone."""
    loaded = with_aggregate_shares(open_warehouse(spark, raw_dir), LandedInputs(spark, raw_dir))
    return loaded.table(population_part(seeds.SRC_SHARES)).select(
        "iso3", "religion_name", "year", "affiliated_count", "affiliated_pct_country", "country_total_pop", "source")
