"""Checked broadcasts and entity resolution."""

from __future__ import annotations

from panelhouse.operators.joins import dim_join, resolve_code, resolve_name, small_side


def _join_strategy(spark, dim_side) -> str:
    fact = spark.range(1000).selectExpr("id % 3 as k", "id as x")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact.join(dim_side, "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    return "broadcast" if "BroadcastHashJoin" in plan else "shuffle"


def test_small_side_hints_only_under_the_bound(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert _join_strategy(spark, small_side(dim, rows=2)) == "broadcast"
    assert _join_strategy(spark, small_side(dim, rows=None)) == "shuffle"
    assert _join_strategy(spark, small_side(dim, rows=10, max_rows=5)) == "shuffle"


def test_dim_join_keeps_unmatched_facts_on_left_join(spark):
    fact = spark.createDataFrame([(1, 10), (3, 30), (None, 40)], "k int, x int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    got = sorted((tuple(r) for r in dim_join(fact, dim, "k", 2, "left").collect()), key=repr)
    assert got == sorted([(1, 10, "a"), (3, 30, None), (None, 40, None)], key=repr)


def test_resolve_code_prefers_iso3_then_iso2(spark):
    dim = spark.createDataFrame([("NGA", "NG", "Nigeria"), ("GHA", "GH", "Ghana")],
                                "iso3 string, iso2 string, country_name string")
    df = spark.createDataFrame([("NGA",), ("GH",), ("XX",), (None,)], "code string")
    got = {r.code: r.iso3 for r in resolve_code(df, df["code"], dim, 2).collect()}
    assert got == {"NGA": "NGA", "GH": "GHA", "XX": None, None: None}


def test_resolve_name_folds_case_and_never_duplicates_rows(spark):
    # Two members share a name: the lookup keeps one, so no fact row is repeated.
    dim = spark.createDataFrame([("NGA", "Nigeria"), ("NGX", "nigeria"), ("GHA", "Ghana")],
                                "iso3 string, country_name string")
    df = spark.createDataFrame([("NIGERIA", 1), ("Ghana", 2), ("Atlantis", 3)], "name string, n int")
    got = sorted((r.n, r.iso3) for r in resolve_name(df, df["name"], dim, 3).collect())
    assert got == [(1, "NGA"), (2, "GHA"), (3, None)]
