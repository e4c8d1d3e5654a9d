"""Operator options beyond the defaults the named queries use.

Rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from larder.operators.clean import select_columns
from larder.operators.incremental import filter_after_watermark, high_watermark, watermark_reasons
from larder.operators.profile import column_null_rates, column_quantiles, duplicate_keys, preview, quantile_cuts, top_values


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(
        [("a", "10", None, 1.0), ("a", "12", "x", 2.0), ("b", None, None, 3.0), ("c", "7", "y", None), ("c", "7", "y", 5.0)],
        "code string, t string, tag string, v double",
    )


def test_select_columns_modes(df):
    assert select_columns(df, ["v", "code"]).columns == ["v", "code"]
    assert select_columns(df, ["v", "nope"], strict=False).columns == ["v"]
    assert select_columns(df, contains="t").columns == ["t", "tag"]
    with pytest.raises(ValueError):
        select_columns(df, ["nope"])


def test_sorted_null_rates(df):
    got = [(r.col_name, r.null_rate) for r in column_null_rates(df, sort=True).collect()]
    assert got == [("tag", 0.4), ("t", 0.2), ("v", 0.2), ("code", 0.0)]


def test_duplicate_keys_top_k(df):
    timed = df.select("code", F.col("t").cast("long").alias("t"))
    got = [(r.code, r.rows, r.oldest_t, r.latest_t) for r in duplicate_keys(timed, ["code"], "t", limit=1).collect()]
    assert got == [("a", 2, 10, 12)]


def test_preview_with_its_own_order(df):
    got = [tuple(r) for r in preview(df, ["code", "v"], n=2, non_null="v", order_by=["v"]).collect()]
    assert got == [("a", 1.0), ("a", 2.0)]


def test_top_values_ranks_nulls_last(df):
    got = [tuple(r) for r in top_values(df, "tag", 3).collect()]
    assert got == [(1, "y", 2), (2, None, 2), (3, "x", 1)]


def test_watermark_filter_and_reasons(df):
    assert high_watermark(df, "t").collect()[0][0] == 12
    assert sorted(r.code for r in filter_after_watermark(df, 9, "t").collect()) == ["a", "a"]
    assert filter_after_watermark(df, None, "t").count() == 5
    reasons = {r.reason: r.rows for r in watermark_reasons(df, 9, "t").collect()}
    assert reasons == {"appended": 2, "no_time": 1, "at_or_below_mark": 2}


def test_quantile_modes(spark):
    values = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"))
    exact = {r.p: r.value for r in column_quantiles(values, ["x"], [0.25, 0.5, 0.999], exact=True).collect()}
    assert exact == {0.25: 250.0, 0.5: 500.0, 0.999: 999.0}
    approx = {r.p: r.value for r in column_quantiles(values, ["x"], [0.5], exact=False, relative_error=0.01).collect()}
    assert abs(approx[0.5] - 500) <= 10
    assert quantile_cuts(values, ["x"], 0.99) == {"x": 990.0}
