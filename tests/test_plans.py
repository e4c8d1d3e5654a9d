"""Physical-plan properties that matter at scale."""

from pyspark.sql import functions as F

from larder import spec
from larder.plans import queries
from larder.plans.cleaning import clean_products, silver_rows, valid_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_no_shuffle(spark, data_dir):
    text = plan(valid_rows(queries.committed_bronze(spark, f"{data_dir}/sf0.01")))
    assert "Python" not in text and "ArrowEval" not in text
    assert "Exchange" not in text


def test_each_number_text_is_parsed_once(spark):
    raw = spark.range(3).select(*(F.col("id").cast("string").alias(c) for c in spec.KEPT_COLUMNS))
    text = silver_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("RLIKE") == len(spec.NUTRIENTS)


def test_committed_read_pushes_the_load_filter_to_the_scan(spark, data_dir):
    text = queries.committed_bronze(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(ingest_at_t" in text or "In(ingest_at_t" in text


def test_newest_per_code_with_ties_first_is_one_partial_aggregate(spark, data_dir):
    df = queries.latest_per_code_first(spark, f"{data_dir}/sf0.01")
    text = plan(df)
    assert "Window" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_clean_products_does_not_window_on_the_code(spark, data_dir):
    text = plan(clean_products(queries.committed_bronze(spark, f"{data_dir}/sf0.01")))
    assert "Window" not in text


def _exchanges_below(plan_text: str, marker: str) -> int:
    """Exchanges in the subtree printed after the first line containing ``marker``."""
    lines = plan_text.splitlines()
    start = next(i for i, line in enumerate(lines) if marker in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    count = 0
    for line in lines[start + 1 :]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        count += "Exchange" in line
    return count


def test_merge_source_shuffles_once(spark, data_dir):
    from larder.operators.merge import upsert
    from larder.plans.cleaning import silver_rows

    folder = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = upsert(queries.silver(spark, folder), silver_rows(queries.committed_bronze(spark, folder)), ["code"])
        text = plan(merged)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Source side: one exchange for the per-code aggregate, none for the key check or the join.
    assert _exchanges_below(text, "Window [count(1)") == 1
    assert text.count("Exchange hashpartitioning") == 2


def test_list_explode_runs_in_generated_code(spark, data_dir):
    from larder.operators.gold import brand_nutrition_profile

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(brand_nutrition_profile(queries.silver(spark, f"{data_dir}/sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "lambdafunction" not in text
    assert any("Generate explode" in line and "*(" in line for line in text.splitlines())


def test_newest_wins_merge_reads_each_side_once(spark, data_dir):
    from larder import spec
    from larder.operators.merge import merge_newest
    from larder.plans.cleaning import TIE_COLUMNS, silver_rows

    folder = f"{data_dir}/sf0.01"
    offered = silver_rows(queries.committed_bronze(spark, folder))
    text = plan(merge_newest(queries.silver(spark, folder), offered, spec.KEY, spec.TIME, TIE_COLUMNS))
    assert text.count("FileScan parquet") == 2
