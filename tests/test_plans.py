"""Physical plans of the analyses: native, no all-pairs joins, pruned scans.

Every analysis with reference SQL is planned over a small build.  Its plan must
run no Python evaluation, join nothing as a Cartesian product or nested loop,
and, where the analysis reads one source of the population facts, prune the
scan to that source's partition.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from tables import dataset
from panelhouse.plans import loads, seeds
from panelhouse.plans.warehouse import open_warehouse
from panelhouse.sources.fs import file_listing
from panelhouse.sources.landed import LandedInputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def folder(data_root):
    return dataset(data_root, "sf0.001")


@pytest.mark.parametrize("job, source", [("load_country_seed", seeds.SRC_SEED),
                                         ("load_regional_backfill", seeds.SRC_KEY)])
def test_population_loads_read_and_write_only_their_source(spark, folder, job, source):
    wh = open_warehouse(spark, folder)
    part = loads.population_part(source)
    st = loads.LoadState(wh, LandedInputs(spark, folder), datetime(2027, 1, 1), wh.stage_dir)
    tables = getattr(loads, job)(st).tables
    assert [name for name in tables if name.startswith("fact_")] == [part]
    read = {f for f in tables[part].inputFiles() if "/fact_religious_population/" in f}
    assert read and all(f"/{part}/" in f for f in read)

    # The build's own step wrote no file of another source, and the next version keeps their folders.
    written = [name for name, _, _ in file_listing(spark, f"{wh.steps[job]}/tables") if "/fact_" in name]
    assert written and all(f"/{part}/" in name for name in written)
    before, names = wh.before(job), list(wh.steps)
    after = wh.before(names[names.index(job) + 1])
    assert {k for k in after.paths if k.startswith("fact_") and after.paths[k] != before.paths.get(k)} == {part}
    assert wh.table("fact_religious_population").count() == wh.rows("fact_religious_population")


@pytest.mark.parametrize("job", ["load_shares_with_population", "load_indicators"])
def test_load_reports_do_not_repeat_the_steps_of_the_load(spark, folder, job):
    wh = open_warehouse(spark, folder)
    st = loads.LoadState(wh.before(job), LandedInputs(spark, folder), datetime(2027, 1, 1), wh.stage_dir)
    plan = getattr(loads, job)(st).report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") + plan.count("BroadcastExchange") < 25


def test_survey_rows_are_dealt_out_before_their_copies_are_counted(spark):
    rows = spark.createDataFrame([("a.csv", 1, "NGA", 2010, 1, 1, 1, 0.5)] * 2, (
        "source_file string, row_in_file long, country_alpha string, year int, v9 int, v185 int, v186 int, "
        "weight_w double"))
    tagged = loads.survey_tagged_rows(rows, spark.createDataFrame([("NGA",)], "iso3 string"), 1)
    _, before_shuffle = tagged._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "Aggregate" not in before_shuffle
    assert [(row.iso3, row.copies) for row in tagged.collect()] == [("NGA", 2)]


def test_projection_cells_are_not_joined_with_their_years(spark, folder, monkeypatch):
    """A join could broadcast the cells, which are as many as the input but compress to a small file."""
    wh = open_warehouse(spark, folder)
    plans, write = {}, loads.LoadState.written

    def written(st, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(st, df, name)

    monkeypatch.setattr(loads.LoadState, "written", written)
    loads.load_wide_projections(loads.LoadState(wh, LandedInputs(spark, folder), datetime(2027, 1, 1), wh.stage_dir))
    assert "FileScan" in plans["projections"] and "Join" not in plans["projections"]
