"""Landings that differ from the usual one: no sheets of single categories, and measures that fit no column."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelhouse.plans import operations
from panelhouse.plans.share_fallback import load_shares_from_aggregate
from panelhouse.plans.warehouse import open_warehouse
from panelhouse.sources import staging
from tables import dataset


def _landing(source: str, target: Path, **changed: pd.DataFrame) -> str:
    for table in Path(source).iterdir():
        if table.stem in changed:
            changed[table.stem].to_parquet(target / table.name)
        else:
            (target / table.name).symlink_to(table)
    return str(target)


@pytest.fixture(scope="module")
def usual(data_root):
    return dataset(data_root, "odd")


@pytest.fixture(scope="module")
def changed(usual, tmp_path_factory):
    """The odd tables without sheets of single categories, and with measures, made up for this test, that are too large."""
    sheets = pd.read_parquet(f"{usual}/share_sheets.parquet")
    sheets = sheets[~sheets["file_name"].str.contains(r"(?:^|/)(?:christians|muslims|no_religion)_")]
    fits = sheets["file_name"].str.contains(r"(?:^|/)aggregate_") & sheets["code"].str.fullmatch("[A-Z]{3}")
    at = sheets.index[fits & sheets["any_religion"].notna()][0]
    sheets.loc[at, ["code", "year", "any_religion"]] = ["QQQ", "2010", 12345.6]
    moves = pd.read_parquet(f"{usual}/movement_estimates.parquet")
    moves.loc[0, "pct_of_christians"] = 1e6
    figures = pd.read_parquet(f"{usual}/published_figures.parquet")
    figures.loc[figures.index[figures["figure_set"] == "country_figures"][0], "pct"] = -4000.0
    return _landing(usual, tmp_path_factory.mktemp("landed"), share_sheets=sheets, movement_estimates=moves,
                    published_figures=figures)


def test_a_landing_without_single_sheets_loads_from_the_aggregate_ones(spark, usual, changed):
    columns = ("iso3", "religion_name", "year", "affiliated_count", "affiliated_pct_country", "country_total_pop", "source")
    got = set(map(tuple, operations.load_shares_with_population(spark, changed).select(*columns).collect()))
    expect = set(map(tuple, load_shares_from_aggregate(spark, usual).select(*columns).collect()))
    assert got and len(got - expect) <= 1 and len(expect - got) <= 1  # one line is made up
    assert {r[1] for r in got} == {"Any Religion"}


def test_measures_that_do_not_fit_are_kept_and_reported(spark, changed):
    found = {(r.table_name, r.rule, r.column_name): r.violations
             for r in operations.constraint_violations(spark, changed).collect()}
    share = ("fact_religious_population", "precision", "affiliated_pct_country")
    # The share is read by two loads: as the fallback and as the share of any religion.
    assert found == {share: 3, ("fact_pentecostal_growth", "precision", "pct_of_christians"): 1}
    wh = open_warehouse(spark, changed)
    values = Counter((r.iso3, r.value) for r in wh.extra("misfits").collect())
    assert values["QQQ", "12345.6"] == 2
    assert wh.table("fact_religious_population").where("iso3 = 'QQQ'").count() == 0
    reasons = {(r.job, r.reason): r.rows for r in operations.build_warehouse(spark, changed).collect()}
    assert {job: n for (job, reason), n in reasons.items() if reason == "too large"} == {
        "load_shares_with_population": 1, "load_aggregate_share": 1, "load_country_seed": 1, "load_movement_estimates": 1}


def _input_rows(folder: str, kinds: str) -> dict[str, int]:
    """The input rows of each load, counted from the landed files."""
    def read(name):
        return pd.read_parquet(f"{folder}/{name}.parquet")

    figures, lines = read("published_figures")["figure_set"].value_counts(), read("share_sheets")["file_name"]

    def sheet_lines(kind):
        return int(lines.str.contains(rf"(?:^|/)(?:{kind})_\d+\.").sum())

    import json

    def records(name):
        pages = [json.loads(body) for body in read(name)["body"]]
        found = [page[1] if len(page) > 1 and isinstance(page[1], list) else [] for page in pages]
        return sum(max(1, len(rows)) for rows in found)  # a page without records counts once

    return {
        "load_key_figures": figures["key_figures"], "load_country_seed": figures["country_figures"],
        "load_regional_backfill": figures["regional_backfill"], "load_movement_estimates": len(read("movement_estimates")),
        "load_wide_projections": len(read("projection_cells")), "load_survey": len(read("respondents")),
        "load_entity_metadata": records("country_pages"), "load_indicators": records("indicator_pages"),
        "load_aggregate_share": sheet_lines("aggregate"), "load_multi_category": 7 * sheet_lines("multi"),
        "load_shares_with_population": sheet_lines(kinds) + len(read("population_rows")),
    }


@pytest.mark.parametrize("name, kinds", [("usual", "christians|muslims|no_religion"), ("changed", "aggregate")])
def test_every_input_row_has_one_outcome(spark, request, name, kinds):
    folder = request.getfixturevalue(name)
    report = operations.build_warehouse(spark, folder).toPandas()
    assert not report.duplicated(["job", "status", "reason"]).any() and (report["rows"] > 0).all()
    rows = report.groupby("job")["rows"].sum().drop("load_dimensions")
    assert rows.to_dict() == _input_rows(folder, kinds)


def test_csv_stage_reads_back_what_was_written(spark, tmp_path):
    rows = [("a, b", 1, 1.5, None), ("", None, np.nan, "2024-01-02 03:04:05.678901"), (None, -3, 1e300, None),
            (' "quoted"\nand\r\nbroken \\" ', 2**60, None, "1999-12-31 23:59:59")]
    df = spark.createDataFrame(rows, "t string, n long, x double, at string").selectExpr(
        "t", "n", "x", "cast(at as timestamp) at", "cast(n % 7 as decimal(5,2)) d", "cast(at as timestamp_ntz) ntz")
    built = []

    def build():
        built.append(1)
        return df

    for _ in range(2):
        back = staging.stage_csv(spark, str(tmp_path / "stage"), build)
        assert back.dtypes == df.dtypes
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert len(built) == 1


def test_first_source_with_rows_is_taken(spark):
    none, some = spark.range(0), spark.range(2)

    def never():
        raise AssertionError("built without need")

    assert staging.first_available({"gone": lambda: None, "empty": lambda: none, "full": lambda: some,
                                    "late": never})[0] == "full"
    name, rows = staging.first_available({"gone": lambda: None, "empty": lambda: none})
    assert name == "empty" and rows.isEmpty()
