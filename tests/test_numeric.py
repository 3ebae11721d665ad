"""Exact half-up arithmetic and number parsing against Python's decimal module."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from panelhouse.functions.numeric import div_half_up, mean_half_up, parse_number, pct_half_up, year_of


def _half_up(fr: Fraction, dp: int) -> Decimal:
    """``fr`` rounded half away from zero to ``dp`` places, exactly."""
    scaled = abs(fr) * 10 ** dp
    whole, rest = divmod(scaled.numerator, scaled.denominator)
    if 2 * rest >= scaled.denominator:
        whole += 1
    return Decimal(-whole if fr < 0 else whole).scaleb(-dp)


def test_div_half_up_matches_exact_fractions(spark):
    rng = random.Random(7)
    rows = [(5, 2), (-5, 2), (5, -2), (1, 3), (2, 3), (0, 7), (7, 0), (None, 3), (3, None),
            (12345, 1000), (123445, 10000), (10 ** 17, 3), (-1, 2000)]
    rows += [(rng.randint(-10 ** 12, 10 ** 12), rng.choice([1, 2, 3, 7, 8, 1000, 999983, -4]))
             for _ in range(300)]
    df = spark.createDataFrame(rows, "n long, d long")
    for dp in (0, 1, 2, 4):
        got = df.select("n", "d", div_half_up("n", "d", dp).alias("q")).collect()
        for r in got:
            if r.n is None or r.d is None or r.d == 0:
                assert r.q is None, r
            else:
                assert r.q == _half_up(Fraction(r.n, r.d), dp), (r, dp)


def test_pct_and_mean_round_once(spark):
    df = spark.createDataFrame([(1, 8, Decimal("12.345"), 1), (1, 3, Decimal("0.005"), 2),
                                (0, 5, Decimal("10.000"), 4)], "part long, whole long, total decimal(10,3), n long")
    got = df.select(pct_half_up("part", "whole", 2).alias("p"),
                    mean_half_up("total", "n", 3, 2).alias("m")).collect()
    assert [r.p for r in got] == [Decimal("12.50"), Decimal("33.33"), Decimal("0.00")]
    # 12.345 / 1 -> 12.35 (one rounding), 0.005 / 2 = 0.0025 -> 0.00, 10 / 4 = 2.5
    assert [r.m for r in got] == [Decimal("12.35"), Decimal("0.00"), Decimal("2.50")]


def test_parse_number_and_year(spark):
    texts = ["1,234", " 123.0 ", "2010.0", "-7.9", ".5", "<10,000", "n/a", "", None, "1e3", "+4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_number("t").alias("v"), parse_number("t", integral=True).alias("i"),
                    year_of("t").alias("y")).collect()
    values = [r.v for r in got]
    assert values[:5] == [Decimal("1234"), Decimal("123"), Decimal("2010"), Decimal("-7.9"), Decimal("0.5")]
    assert values[5:10] == [None] * 5
    assert values[10] == Decimal("4")
    assert [r.i for r in got][:5] == [1234, 123, 2010, -7, 0]
    assert got[2].y == 2010 and got[6].y is None


def test_parse_number_is_a_builtin_expression(spark):
    df = spark.createDataFrame([("1,000",)], "t string").select(parse_number("t").alias("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert df.first().v == Decimal("1000")


def test_count_from_a_long_share_is_cut_once(spark):
    from panelhouse.functions.numeric import share_to_count

    rows = [(1_400_000_000, 33.3333339), (200, 50.0), (199, 50.0), (0, 5.0), (7, None)]
    got = spark.createDataFrame(rows, "t long, p double").select(share_to_count("t", "p").alias("n")).collect()
    assert [r.n for r in got] == [466_666_674, 100, 99, None, None]
