"""Rows that the load jobs skip for want of a country or of a known header, counted by hand from the landed rows."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelhouse.plans import loads, operations
from tables import dataset


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """The odd tables, with a made-up country in place of Niger in the projections, one of its cells being no number."""
    copy = tmp_path_factory.mktemp("landed")
    for table in Path(dataset(data_root, "odd")).iterdir():
        if table.name != "projection_cells.parquet":
            (copy / table.name).symlink_to(table)
    cells = pd.read_parquet(f"{data_root}/odd/projection_cells.parquet")
    made_up = cells["country"].str.strip() == "Niger"
    cells.loc[made_up, "country"] = " Atlantis"
    cells.loc[made_up.idxmax(), "cell"] = "n/a"
    cells.to_parquet(copy / "projection_cells.parquet")
    return str(copy)


@pytest.fixture(scope="module")
def found(spark, folder):
    rows = operations.unmatched_entities(spark, folder).collect()
    assert len({(r.job, r.entity, r.code) for r in rows}) == len(rows)
    return rows


def _text(value):
    return None if value is None or value != value else value


@pytest.mark.parametrize("job, kind, fits", [
    ("load_aggregate_share", "aggregate", lambda code: re.fullmatch("[A-Z]{3}", code)),
    ("load_multi_category", "multi", lambda code: len(code) == 3 and code != "NAN")])
def test_sheet_lines_with_a_bad_code(folder, found, job, kind, fits):
    lines = pd.read_parquet(f"{folder}/share_sheets.parquet")
    expect = Counter()
    for file, entity, code in zip(lines["file_name"], lines["entity"], lines["code"]):
        entity, code = _text(entity), _text(code)
        plain = (code or "").strip().upper()
        total = (entity or "").strip().lower() in ("total", "world") or plain == "OWID_WRL"
        if re.search(rf"(^|/){kind}_\d+\.", file) and not fits(plain) and not total:
            expect[entity, code] += 1
    assert {(r.entity, r.code): r.rows for r in found if r.job == job} == expect


def test_every_cell_of_an_unknown_country_counts(folder, found):
    cells = Counter(pd.read_parquet(f"{folder}/projection_cells.parquet")["country"])
    got = {r.entity: r.rows for r in found if r.job == "load_wide_projections"}
    assert got == {" Atlantis": cells[" Atlantis"]}


def test_a_respondent_row_that_fits_no_header_says_so(spark, folder):
    rows = spark.read.parquet(f"{folder}/respondents.parquet")
    keys = ("source_file", "row_in_file")
    blank = rows.limit(1).select(*(c if c in keys else F.lit(None).cast(t).alias(c) for c, t in rows.dtypes))
    countries = spark.createDataFrame([("FRA",)], "iso3 string")
    (row,) = loads.survey_tagged_rows(blank, countries, 1).collect()
    assert (row.layout, row.reason) == (None, "unknown layout")
