"""Wide-to-long reshaping, header parsing and code recoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelhouse.operators.reshape import parse_year_category_header, recode, unpivot_columns


def test_unpivot_columns_keeps_or_drops_nulls(spark):
    df = spark.createDataFrame([("NGA", 1.0, None), ("GHA", None, 2.0)], "iso3 string, a double, b double")
    long = unpivot_columns(df, ["iso3"], {"a": "alpha", "b": "beta"})
    assert sorted(tuple(r) for r in long.collect()) == sorted(
        [("NGA", "alpha", 1.0), ("NGA", "beta", None), ("GHA", "alpha", None), ("GHA", "beta", 2.0)], key=repr)
    dense = unpivot_columns(df, ["iso3"], {"a": "alpha", "b": "beta"}, keep_nulls=False)
    assert sorted(tuple(r) for r in dense.collect()) == [("GHA", "beta", 2.0), ("NGA", "alpha", 1.0)]


def test_parse_year_category_header(spark):
    headers = ["2010 Christians", "Muslims 2050", "2020_Hindus", " Buddhists ", "Total"]
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    rank, year, cat = parse_year_category_header(F.col("h"))
    got = [tuple(r) for r in df.select(rank, year, cat).collect()]
    assert got == [(1, 2010, "Christians"), (2, 2050, "Muslims"), (3, 2020, "Hindus"),
                   (4, None, "Buddhists"), (4, None, "Total")]


def test_recode(spark):
    df = spark.createDataFrame([("ROM",), ("NGA",), (None,)], "c string")
    got = [tuple(r) for r in df.select(recode(F.col("c"), {"ROM": "ROU"}),
                                       recode(F.col("c"), {"ROM": "ROU"}, keep_unmapped=False)).collect()]
    assert got == [("ROU", "ROU"), ("NGA", None), (None, None)]
