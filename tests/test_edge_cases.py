"""Exact semantics of the cleaning and loading rules on hand-written odd inputs.

All rows here, including the deliberately malformed texts, are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder import spec
from larder.functions import clean_tags, enum_value, lenient_double, lenient_long, nullify, rounded_ratio
from larder.operators.clean import conform_schema, filter_ranges
from larder.operators.dedup import latest_per_key
from larder.operators.merge import upsert
from larder.operators.profile import column_quantiles, sample_by_key, time_range
from larder.plans import jobs
from larder.plans.cleaning import clean_products, silver_rows
from larder.sources.lakehouse import LayerStore


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_long_takes_the_integer_part(spark):
    got = [r[0] for r in one_col(spark, ["abc", "12.9", " 12 ", "1e3", "-7", "+3.", "", None, "2024-01-01"]).select(lenient_long("v")).collect()]
    assert got == [None, 12, 12, None, -7, 3, None, None, None]


def test_lenient_double_accepts_numbers_only(spark):
    vals = ["1e3", "1,5", "<0.5", "5d", " 12 ", "NaN", "Infinity", "abc", "", None, ".5", "traces"]
    got = [r[0] for r in one_col(spark, vals).select(lenient_double("v")).collect()]
    assert got[0] == 1000.0 and got[4] == 12.0 and got[10] == 0.5
    assert got[5] != got[5]  # NaN
    assert got[6] == float("inf")
    assert [got[i] for i in (1, 2, 3, 7, 8, 9, 11)] == [None] * 7


def test_watermark_is_strict_and_global(spark, root):
    store = LayerStore(spark, root)
    schema = "code string, product_name string, last_modified_t string"
    jobs.bronze_first_load(store, spark.createDataFrame([("OLD", "x", "2000")], schema), dt.datetime(2026, 1, 1))
    offered = spark.createDataFrame([("A", "a", "1999"), ("B", "b", "2000"), ("C", "c", "2001"), ("D", "d", None)], schema)
    result = jobs.bronze_incremental_load(store, offered, dt.datetime(2026, 1, 2))
    assert (result.appended, result.no_time, result.at_or_below_mark) == (1, 1, 2)
    assert [r.code for r in store.read_version(spec.BRONZE, result.version, None).collect()] == ["C"]
    again = jobs.bronze_incremental_load(store, offered, dt.datetime(2026, 1, 3))
    assert again.version is None and again.appended == 0


def test_ties_keep_and_first_and_null_keys(spark):
    df = spark.createDataFrame(
        [("A", 5, "y"), ("A", 5, "x"), ("A", 4, "a"), (None, 9, "n"), ("B", None, "b")],
        "code string, last_modified_t long, product_name string",
    )
    assert latest_per_key(df, ["code"], "last_modified_t", "keep").count() == 2
    first = latest_per_key(df, ["code"], "last_modified_t", "first").collect()
    assert [(r.code, r.product_name) for r in first] == [("A", "x")]


def test_upsert_replaces_whole_rows_and_rejects_duplicate_keys(spark):
    target = spark.createDataFrame([("A", 10, "Acme"), ("A", 10, "Acme"), ("B", 1, "Bee")], "code string, t long, brands string")
    source = spark.createDataFrame([("A", 5, None), ("C", 2, "Sea")], "code string, t long, brands string")
    got = sorted(tuple(r) for r in upsert(target, source, ["code"]).collect())
    assert got == [("A", 5, None), ("A", 5, None), ("B", 1, "Bee"), ("C", 2, "Sea")]
    assert sorted(tuple(r) for r in upsert(spark.createDataFrame(got, "code string, t long, brands string"), source, ["code"]).collect()) == got
    with pytest.raises(Exception, match="more than once"):
        upsert(target, source.unionByName(source), ["code"]).collect()


def _bronze(spark, rows):
    cols = {c: None for c in spec.KEPT_COLUMNS}
    out = []
    for r in rows:
        d = dict(cols)
        d.update(r)
        out.append(tuple(d[c] for c in spec.KEPT_COLUMNS))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in spec.KEPT_COLUMNS))


def test_latest_valid_revision_wins(spark):
    df = _bronze(spark, [
        {"code": "A", "product_name": "ok", "last_modified_t": "1000", "fat_100g": "5"},
        {"code": "A", "product_name": "bad", "last_modified_t": "2000", "fat_100g": "500"},
    ])
    assert [r.product_name for r in clean_products(df).collect()] == ["ok"]


def test_row_with_only_code_name_and_time_is_kept(spark):
    df = _bronze(spark, [{"code": "A", "product_name": "n", "last_modified_t": "1000"}])
    assert silver_rows(df).count() == 1


def test_sentinels_trim_spaces_only(spark):
    got = [r[0] for r in one_col(spark, [" N/A ", "\tna", " Acme ", "UNKNOWN", "\u00a0na"]).select(nullify("v")).collect()]
    assert got == [None, "\tna", " Acme ", None, "\u00a0na"]


def test_grades_are_not_trimmed(spark):
    got = [r[0] for r in one_col(spark, ["A", " a", "e", "f"]).select(enum_value("v", spec.GRADES)).collect()]
    assert got == ["a", None, "e", None]


def test_tags_keep_order_repeats_and_empty_items(spark):
    got = one_col(spark, ["en:a, fr:b ,,EN:c,en:a", "eng:d", "en:fr:e", "en: f"]).select(clean_tags("v")).collect()
    assert [r[0] for r in got] == [["a", "b", "", "EN:c", "a"], ["eng:d"], ["fr:e"], [" f"]]


def test_bounds_are_inclusive_and_nan_fails(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 900.0, 900.5, -1.0, float("nan"), None]], "energy_kcal_100g double")
    got = [r[0] for r in filter_ranges(df, {"energy_kcal_100g": (0.0, 900.0)}).collect()]
    assert got == [0.0, 900.0, None]


def test_conform_schema_rejects_null_required_field(spark):
    df = spark.createDataFrame([(None, 1, "n")], "code string, last_modified_t long, product_name string")
    with pytest.raises(Exception):
        conform_schema(df).collect()


def test_exact_p99_ignores_a_single_huge_value(spark):
    df = spark.range(100000).select((F.col("id") % 100).cast("double").alias("x"))
    df = df.withColumn("x", F.when(F.monotonically_increasing_id() == 0, F.lit(1e9)).otherwise(F.col("x")))
    row = column_quantiles(df, ["x"], [0.99], exact=True).collect()[0]
    assert row.value < 100


def test_keyed_sample_is_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.lpad(F.col("id").cast("string"), 13, "0").alias("code"))
    one = sorted(r.code for r in sample_by_key(df.coalesce(1), "code", 0.05, 42).collect())
    four = sorted(r.code for r in sample_by_key(df.repartition(4), "code", 0.05, 42).collect())
    assert one == four and 150 < len(one) < 350


def test_times_compare_as_numbers(spark):
    df = spark.createDataFrame([("999",), ("1000",)], "t string").select(lenient_long("t").alias("t"))
    assert time_range(df, "t").collect()[0].max_date == "1970-01-01 00:16:40"


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (0, 0)], "a long, n long")
    assert [r[0] for r in df.select(rounded_ratio("a", "n")).collect()] == [0.15, 0.33, None]


def test_binary_search_counts_values_below(spark):
    from larder.functions.ordering import count_below

    bounds = [1.0, 2.0, 2.0, 5.0, float("nan")]
    rows = [(v,) for v in [0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 9.0, float("nan")]]
    df = spark.createDataFrame(rows, "v double").select("v", F.array(*[F.lit(b) for b in bounds]).alias("b"))
    got = [r[0] for r in df.select(count_below("b", "v", len(bounds))).collect()]
    assert got == [sum(1 for b in bounds if (b < v if v == v else b == b)) for (v,) in rows]


def _python_double(text):
    import re

    if text is None or not re.fullmatch(r"\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)|(?i:nan))\s*", text, re.ASCII):
        return None
    # White space here is ASCII only: a non-breaking space is not trimmed.
    return float(text.strip(" \t\n\r\f\v"))


def _python_long(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]*)?", text.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def test_lenient_casts_agree_with_an_independent_parser(spark):
    import random

    rng = random.Random(11)
    alphabet = list("0123456789+-.eE ,") + ["\t", "nan", "inf", "x", "\u00a0"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    texts += ["99999999999999999999", "-9223372036854775808", "9223372036854775808", "1e400", "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", lenient_double("v").alias("d"), lenient_long("v").alias("l"))
    for r in df.collect():
        want_d, want_l = _python_double(r.v), _python_long(r.v)
        assert r.l == want_l, r.v
        if want_d is None or r.d is None:
            assert want_d is None and r.d is None, repr(r.v)
        else:
            assert (want_d != want_d and r.d != r.d) or want_d == r.d, r.v


def test_ratios_and_epoch_text_agree_with_python(spark):
    import datetime as pydt
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from larder.functions import epoch_to_text, epoch_year

    rng = random.Random(5)
    pairs = [(rng.randint(0, 10**6), rng.randint(1, 10**6)) for _ in range(500)] + [(29, 200), (1, 8), (5, 1000), (2**40, 3)]
    got = [r[0] for r in spark.createDataFrame(pairs, "a long, n long").select(rounded_ratio("a", "n")).collect()]
    want = [float((Decimal(a) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for a, n in pairs]
    assert got == want

    times = [rng.randint(-2 * 10**9, 10**10) for _ in range(500)] + [0, -1, 86399, 86400, 4102444800]
    rows = spark.createDataFrame([(t,) for t in times], "t long").select("t", epoch_to_text("t").alias("s"), epoch_year("t").alias("y")).collect()
    epoch = pydt.datetime(1970, 1, 1)
    for r in rows:
        d = epoch + pydt.timedelta(seconds=r.t)
        assert r.s == d.strftime("%Y-%m-%d %H:%M:%S") and r.y == d.year, r.t
