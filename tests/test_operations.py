"""Operational outputs of a build that have no single reference statement.

Each is checked by brute force in plain Python over the landed rows, by an
exact round trip, or against the invariants the output promises.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tables import dataset
from panelhouse.functions.classify import RULE_SETS
from panelhouse.operators.quality import constraint_violations as find_violations
from panelhouse.plans import operations
from panelhouse.plans.warehouse import open_warehouse
from panelhouse.schema import TABLES
from panelhouse.sources import fs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request, data_root):
    return dataset(data_root, request.param)


def test_built_warehouse_has_no_constraint_violations(spark, raw_dir):
    assert operations.constraint_violations(spark, raw_dir).collect() == []


def test_constraint_violations_finds_each_broken_rule(spark, raw_dir):
    wh = open_warehouse(spark, raw_dir)
    tables = {n: wh.table(n) for n in TABLES}
    dim = tables["dim_country"]
    first = dim.limit(1)
    # Made-up broken rows: a repeated country, an over-long code and a NULL name.
    broken = (first.unionByName(first.withColumn("iso3", F.lit("TOOLONG")))
              .unionByName(first.withColumn("iso3", F.lit("ZZZ")).withColumn("country_name", F.lit(None))))
    tables["dim_country"] = dim.unionByName(broken)
    got = {(r.rule, r.column_name): r.violations
           for r in find_violations(tables, TABLES).where(F.col("table_name") == "dim_country").collect()}
    assert got[("length", "iso3")] == 1
    assert got[("not_null", "country_name")] == 1
    assert got[("unique", "iso3")] == 2


def test_region_rule_sets_cover_every_country_once_per_rule_set(spark, raw_dir):
    out = operations.region_rule_sets(spark, raw_dir)
    countries = open_warehouse(spark, raw_dir).table("dim_country").count()
    assert out.count() == countries * len(RULE_SETS)
    assert out.select("iso3", "rule_set").distinct().count() == countries * len(RULE_SETS)


def test_stage_wide_tables_reuses_completed_stages(spark, raw_dir):
    first = {r.stage: (r.path, r.rows) for r in operations.stage_wide_tables(spark, raw_dir).collect()}
    again = {r.stage: (r.path, r.rows) for r in operations.stage_wide_tables(spark, raw_dir).collect()}
    assert first == again
    assert all(path is not None for path, _ in first.values())


def test_survey_file_report_lines_add_up(spark, raw_dir):
    rep = operations.survey_file_report(spark, raw_dir).toPandas()
    parts = rep[["no_country", "no_year", "unknown_country", "loaded"]].sum(axis=1)
    assert (parts == rep["lines"]).all()
    landed = pd.read_parquet(f"{raw_dir}/respondents.parquet", columns=["source_file", "row_in_file"])
    distinct = landed.drop_duplicates().groupby("source_file").size()
    assert rep.set_index("source_file")["lines"].sort_index().tolist() == distinct.sort_index().tolist()


# Column roles per header family, as the survey files use them.
_FAMILIES = [
    ("current", ["b_country_alpha", "a_year", "a_wave", "q173", "q6a", "q171", "w_weight"]),
    ("longitudinal", ["s003", "s020", "s002vs", "a006", "f034", "f028", "s017"]),
    ("legacy", ["country_alpha", "year", None, "v9", "v185", "v186", "weight_w"]),
]


def _weighted_shares_by_hand(raw_dir: str, known: set[str]) -> pd.DataFrame:
    df = pd.read_parquet(f"{raw_dir}/respondents.parquet").drop_duplicates(["source_file", "row_in_file"])
    rows = []
    for rec in df.to_dict("records"):
        for _, cols in _FAMILIES:
            if any(c and pd.notna(rec.get(c)) for c in cols):
                break
        else:
            continue
        country, year, wave, imp, person, att, weight = [rec.get(c) if c else None for c in cols]
        code = (country or "").strip().upper()
        code = {"ROM": "ROU", "SCG": "SRB"}.get(code, code)
        if not code or pd.isna(year) or code not in known:
            continue
        rows.append((code, int(year), 0 if wave is None or pd.isna(wave) else int(wave),
                     imp, person, att, 0.0 if pd.isna(weight) else float(weight)))
    r = pd.DataFrame(rows, columns=["iso3", "year", "wave", "imp", "person", "att", "w"])
    out = []
    for key, g in r.groupby(["iso3", "year", "wave"]):
        def share(col, codes):
            valid = g.loc[g[col] > 0, "w"].sum()
            return None if valid <= 0 else 100.0 * g.loc[g[col].isin(codes), "w"].sum() / valid
        out.append((*key, share("imp", [1]), share("att", [1, 2]), share("person", [3]), len(g)))
    return pd.DataFrame(out, columns=["iso3", "year", "wave", "very", "monthly", "atheist", "n"])


def test_survey_weighted_shares_against_brute_force(spark, raw_dir):
    known = {r.iso3 for r in open_warehouse(spark, raw_dir).table("dim_country").select("iso3").collect()}
    expect = _weighted_shares_by_hand(raw_dir, known).set_index(["iso3", "year", "wave"]).sort_index()
    got = (operations.survey_weighted_shares(spark, raw_dir).toPandas()
           .set_index(["iso3", "year", "wave"]).sort_index())
    assert list(got.index) == list(expect.index)
    assert got["respondents"].tolist() == expect["n"].tolist()
    for ours, theirs in (("wpct_religion_very_important", "very"), ("wpct_attend_monthly", "monthly"),
                         ("wpct_convinced_atheist", "atheist")):
        a = got[ours].astype(float).to_numpy()
        b = expect[theirs].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b))
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], atol=0.005 + 1e-9)
