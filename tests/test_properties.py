"""Results do not depend on partitioning or on how input is split.

Rows built inline (such as the shared in-store code) are made up for the tests.
"""

from pyspark.sql import functions as F

from larder import spec
from larder.operators.dedup import latest_per_key
from larder.plans.cleaning import silver_rows
from larder.plans.queries import committed_bronze


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_newest_per_code_is_independent_of_partitioning(spark, data_dir):
    bronze = committed_bronze(spark, f"{data_dir}/odd")
    a = silver_rows(bronze.coalesce(1))
    b = silver_rows(bronze.repartition(7, F.rand(3)))
    assert rows_of(a) == rows_of(b)


def test_first_tie_rule_is_order_independent(spark, data_dir):
    dump = spark.read.parquet(f"{data_dir}/odd/product_dump.parquet").withColumn("_t", F.col(spec.TIME).try_cast("long"))
    others = [c for c in dump.columns if c not in (spec.KEY, "_t")]
    a = latest_per_key(dump.orderBy(F.rand(1)), [spec.KEY], "_t", "first", others)
    b = latest_per_key(dump.orderBy(F.rand(2)).repartition(5), [spec.KEY], "_t", "first", others)
    assert rows_of(a) == rows_of(b)


def test_a_hot_code_holding_a_third_of_rows(spark):
    """One shared in-store code with a third of all rows, many of them exact copies."""
    from pyspark.sql import Row

    hot = [Row(code="2000000000008", last_modified_t=1000 + (i % 50), product_name=f"loose {i % 7}") for i in range(3000)]
    rest = [Row(code=f"{i:013d}", last_modified_t=500 + (i % 3), product_name=f"p{i}") for i in range(6000)]
    df = spark.createDataFrame(hot + rest).repartition(8)
    keep = latest_per_key(df, ["code"], "last_modified_t", "keep")
    first = latest_per_key(df, ["code"], "last_modified_t", "first")
    hot_keep = keep.filter(F.col("code") == "2000000000008")
    assert hot_keep.count() == 60 and hot_keep.select("last_modified_t").distinct().collect()[0][0] == 1049
    assert first.count() == 6001
    assert first.filter(F.col("code") == "2000000000008").collect()[0].product_name == "loose 0"


def test_hot_copy_group_is_split_by_adaptive_skew_join(spark):
    """A group of identical rows holding a third of the input lands in one join partition;
    adaptive execution splits that partition across tasks and the result stays exact."""
    from pyspark.sql import Row

    copies = [Row(code="2000000000008", last_modified_t=7, product_name="loose")] * 40000
    rest = [Row(code=f"{i:013d}", last_modified_t=i % 5, product_name=f"p{i}") for i in range(8000)]
    df = spark.createDataFrame(copies + rest).repartition(8)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = latest_per_key(df, ["code"], "last_modified_t", "keep")
        rows = out.collect()
        assert len(rows) == 48000
        assert sum(1 for r in rows if r.code == "2000000000008") == 40000
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_newest_per_key_matches_a_brute_force(spark):
    """Random made-up rows with NULL keys and times, ties, copies, empty strings and arrays."""
    import random

    rng = random.Random(23)
    texts = [None, "", "a", "B", "é", "a b", "z"]
    rows = []
    for _ in range(600):
        row = (
            rng.choice([None, "k1", "k2", "k3", "k4", " k1"]),
            rng.choice([None, 1, 2, 3, 3]),
            rng.choice(texts),
            rng.choice([None, 1.5, -0.5, 2.0]),
            rng.choice([None, [], ["x"], ["x", "y"], ["", "y"]]),
        )
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    schema = "code string, t long, name string, v double, tags array<string>"
    df = spark.createDataFrame(rows, schema)

    valid = [r for r in rows if r[0] is not None and r[1] is not None]
    newest = {}
    for r in valid:
        newest[r[0]] = max(newest.get(r[0], r[1]), r[1])
    want_keep = sorted((r for r in valid if r[1] == newest[r[0]]), key=str)

    def order(r):
        tags = None if r[4] is None else ",".join(r[4])
        return tuple((x is None, x if x is not None else "") for x in (r[2], r[3], tags))

    want_first = {}
    for r in sorted((r for r in valid if r[1] == newest[r[0]]), key=order):
        want_first.setdefault(r[0], r)

    def plain(df_rows):
        return sorted((tuple(list(x) if isinstance(x, list) else x for x in r) for r in df_rows), key=str)

    got_keep = plain(latest_per_key(df, ["code"], "t", "keep").collect())
    got_first = plain(latest_per_key(df, ["code"], "t", "first").collect())
    assert got_keep == plain(want_keep)
    assert got_first == plain(want_first.values())


def test_validity_intervals_with_a_hot_key_across_partitions(spark):
    """Made-up revisions: one key holds most rows, so it spans several range partitions."""
    import random
    from collections import Counter

    from larder.operators.history import validity_intervals

    rng = random.Random(3)
    rows = [("HOT", rng.randint(1, 3000)) for _ in range(6000)] + [(f"c{i % 300}", rng.randint(1, 50)) for i in range(3000)]
    rows += [(None, 5), ("x", None)]
    df = spark.createDataFrame(rows, "code string, t long")
    counts = Counter((k, t) for k, t in rows if k is not None and t is not None)
    times = {}
    for k, t in counts:
        times.setdefault(k, []).append(t)
    want = []
    for k, ts in times.items():
        ts.sort()
        want += [(k, t, ts[i + 1] if i + 1 < len(ts) else None, counts[(k, t)]) for i, t in enumerate(ts)]
    for parts in (1, 5, 16):
        assert sorted(tuple(r) for r in validity_intervals(df, "code", "t", parts).collect()) == sorted(want)
