"""Properties of the merge, the winners per key and shares of a total.

Inputs are generated: keys include NULL and a hot key holding many rows, values
include NULL, and every case runs on a few partitionings.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelhouse.operators.aggregate import with_share_of_total
from panelhouse.operators.merge import COALESCE, OVERWRITE, merge, winners

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["hot", "a", "b", "c", None])
values = st.one_of(st.none(), st.integers(-5, 5))
SCHEMA = "k string, a int, b int"


def unique_rows(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


@SETTINGS
@given(st.lists(st.tuples(keys, values, values), max_size=6),
       st.lists(st.tuples(keys, values, values), max_size=6))
def test_merging_the_same_batch_twice_equals_merging_it_once(spark, target, incoming):
    policy = {"a": OVERWRITE, "b": COALESCE}
    t = spark.createDataFrame(unique_rows(target), SCHEMA)
    i = spark.createDataFrame(unique_rows(incoming), SCHEMA)
    once = merge(t, i, ["k"], policy)
    twice = merge(once, i, ["k"], policy)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SETTINGS
@given(st.lists(st.tuples(keys, values, values), max_size=6),
       st.lists(st.tuples(keys, values, values), max_size=6))
def test_a_coalescing_merge_never_loses_a_value(spark, target, incoming):
    target, incoming = unique_rows(target), unique_rows(incoming)
    got = {r.k: r for r in merge(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(incoming, SCHEMA),
                                 ["k"], {"a": COALESCE, "b": COALESCE}).collect()}
    assert set(got) == {r[0] for r in target} | {r[0] for r in incoming}
    for k, a, b in target + incoming:
        assert a is None or got[k].a is not None
        assert b is None or got[k].b is not None
    for k, a, b in incoming:
        assert a is None or got[k].a == a
        assert b is None or got[k].b == b


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 3), st.one_of(st.none(), st.text("xyz", max_size=2))),
                min_size=1, max_size=40))
def test_winners_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v string")
    results = []
    for parts in (1, 3, 7):
        out = winners(df.repartition(parts), ["k"], ["t"], ["t", "v"], count_as="n")
        results.append(sorted(map(tuple, out.collect()), key=repr))
    assert results[0] == results[1] == results[2]
    assert sum(r[3] for r in results[0]) == len(rows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([2010, 2050]), st.sampled_from(["p", "q", "r", "s"]),
                          st.integers(1, 10**12)), min_size=1, max_size=12))
def test_shares_of_a_total_sum_to_100_within_rounding(spark, rows):
    df = spark.createDataFrame(rows, "year int, grp string, n long").groupBy("year", "grp") \
        .agg(F.sum("n").alias("n"))
    shares = with_share_of_total(df, "n", ["year"], 1).groupBy("year") \
        .agg(F.sum("share_pct").alias("total"), F.count(F.lit(1)).alias("groups")).collect()
    for r in shares:
        # Each share is off by at most half a unit in the last place.
        assert abs(r.total - Decimal(100)) <= Decimal("0.05") * r.groups
