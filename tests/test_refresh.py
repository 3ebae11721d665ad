"""Later indicator replies and the history of builds."""

from __future__ import annotations

import uuid

import duckdb
import pytest
from panelhouse.plans import operations
from panelhouse.plans.warehouse import Warehouse
from panelhouse.session import checkpoint_root


def test_history_sets_each_build_beside_the_one_before(spark):
    root = f"{checkpoint_root(spark)}/builds-{uuid.uuid4().hex}"

    def report(build: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, "job string, status string, reason string, rows bigint").coalesce(1).write.parquet(
            f"{root}/{build}/steps/00_load/attempt-a/report")

    # Made-up reports of two builds.
    report("first", [("load", "loaded", None, 5), ("load", "skipped", "no code", 2)])
    report("second", [("load", "loaded", None, 7), ("load", "skipped", "bad year", 1)])
    got = operations.load_history.over(Warehouse(spark, f"{root}/second", {}, {}))
    assert sorted(map(str, (r[0:1] + r[3:] for r in map(tuple, got.collect())))) == sorted(map(str, [
        ("first", "loaded", None, 5, None), ("first", "skipped", "no code", 2, None),
        ("second", "loaded", None, 7, 5), ("second", "skipped", "bad year", 1, 0),
        ("second", "skipped", "no code", 0, 2)]))
