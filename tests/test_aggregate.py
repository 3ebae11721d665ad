"""Aggregates against plain Python."""

from __future__ import annotations

import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

from panelhouse.operators.aggregate import exact_median


def test_median_of_odd_and_even_counts_and_ties(spark):
    rng = random.Random(9)
    rows = [(g, Decimal(rng.randint(0, most)) / 1000) for g, most in enumerate([5, 5, 99_999, 99_999, 0, 3] * 5)
            for _ in range(rng.randint(1, 40))] + [(0, None), (99, None), (None, Decimal("1.005"))]
    df = spark.createDataFrame(rows, "g int, x decimal(6,3)").repartition(3)
    expect = {g: statistics.median([x for h, x in rows if h == g and x is not None]).quantize(Decimal("0.01"), ROUND_HALF_UP)
              for g in {h for h, x in rows if x is not None}}
    assert {r.g: r.m for r in exact_median(df, ["g"], "x", 2, "m").collect()} == expect
    plan = exact_median(df, ["g"], "x", 2, "m")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Window") < plan.rindex("Aggregate")  # values are counted first
