"""Upserts, get-or-create and winners per key against plain-Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from panelhouse.operators.merge import COALESCE, KEEP, OVERWRITE, ensure_members, merge, missing_keys, winners


def test_winners_picks_latest_and_counts_candidates(spark):
    rng = random.Random(3)
    # One hot key holds a third of the rows; other keys repeat and tie.
    rows = [("hot", rng.randint(0, 50), rng.choice(["a", "b", None])) for _ in range(300)]
    rows += [(f"k{rng.randint(0, 40)}", rng.randint(0, 5), rng.choice(["x", "y", "z"])) for _ in range(600)]
    rows += [(None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(7)
    got = {r.k: (r.t, r.v, r.n) for r in winners(df, ["k"], ["t"], ["t", "v"], count_as="n").collect()}
    expect = {}
    groups = defaultdict(list)
    for k, t, v in rows:
        groups[k].append((t, v))
    for k, cands in groups.items():
        # Ties on the ordering break on the payload; NULL sorts first.
        best = max(cands, key=lambda c: (c[0], c[1] is not None, c[1] or ""))
        expect[k] = (best[0], best[1], len(cands))
    assert got == expect


def test_winners_earliest(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")], "k string, t int, v string")
    got = {r.k: r.v for r in winners(df, ["k"], ["t"], ["v"], latest=False).collect()}
    assert got == {"a": "early", "b": "only"}


def test_winners_aggregates_partially_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    plan = winners(df, ["k"], ["t"], ["t"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def _merge_expect(target, incoming, policy):
    out = {r[0]: dict(zip(("k", "a", "b", "c"), r)) for r in target}
    for r in incoming:
        new = dict(zip(("k", "a", "b", "c"), r))
        if r[0] not in out:
            out[r[0]] = new
            continue
        old = out[r[0]]
        for col, rule in policy.items():
            if rule == OVERWRITE:
                old[col] = new[col]
            elif rule == COALESCE:
                old[col] = new[col] if new[col] is not None else old[col]
    return [tuple(v.values()) for v in out.values()]


def test_merge_policies(spark):
    schema = "k string, a int, b int, c int"
    target = [("x", 1, 1, 1), ("y", 2, 2, 2), (None, 3, 3, 3)]
    incoming = [("x", None, None, 9), ("z", 5, 5, 5), (None, 7, None, 8)]
    policy = {"a": OVERWRITE, "b": COALESCE, "c": KEEP}
    got = merge(spark.createDataFrame(target, schema), spark.createDataFrame(incoming, schema), ["k"], policy)
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == sorted(_merge_expect(target, incoming, policy), key=repr)


def test_merge_rerun_is_idempotent(spark):
    schema = "k string, a int, b int, c int"
    base = spark.createDataFrame([("x", 1, 2, 3), ("y", None, 5, 6)], schema)
    once = merge(base, base, ["k"], {"a": OVERWRITE, "b": COALESCE})
    twice = merge(once, base, ["k"], {"a": OVERWRITE, "b": COALESCE})
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(base.collect())


def test_merge_stamps_touched_rows_only(spark):
    schema = "k string, a int, loaded_at string"
    target = spark.createDataFrame([("x", 1, "old"), ("y", 2, "old")], schema)
    incoming = spark.createDataFrame([("x", 5, None)], schema)
    got = merge(target, incoming, ["k"], {"a": OVERWRITE}, stamp={"loaded_at": F.lit("new")})
    assert sorted(tuple(r) for r in got.collect()) == [("x", 5, "new"), ("y", 2, "old")]


def test_missing_keys_and_ensure_members(spark):
    dim = spark.createDataFrame([("AAA", "Aland"), ("BBB", "Beta")], "code string, name string")
    cands = spark.createDataFrame([("BBB", "Other Beta", 1), ("CCC", "Gamma late", 9),
                                   ("CCC", "Gamma", 2), (None, "Nothing", 0)],
                                  "code string, name string, pos int")
    assert sorted(r.code for r in missing_keys(cands, dim, ["code"]).collect() if r.code) == ["CCC", "CCC"]
    new_dim, created = ensure_members(dim, cands, "code", ["pos"], ["name"])
    assert [tuple(r) for r in created.collect()] == [("CCC", "Gamma")]
    assert sorted(tuple(r) for r in new_dim.collect()) == [("AAA", "Aland"), ("BBB", "Beta"), ("CCC", "Gamma")]
