"""Second runs, crashes and unusual files: every record is loaded once and reaches silver.

All rows and files here are made up for the tests.
"""

import datetime as dt
import gzip

import pytest

from larder import spec
from larder.functions.text import distinct_items
from larder.operators.clean import cast_lenient
from larder.operators.profile import column_quantiles
from larder.plans import jobs
from larder.plans.cleaning import valid_rows
from larder.sources.delimited import parse_export_files
from larder.sources.lakehouse import LOG_DIR, LayerStore

DAY = dt.datetime(2025, 3, 1, 6, tzinfo=dt.timezone.utc)
COLUMNS = list(spec.KEPT_COLUMNS)


def product(code, time, name="Oat drink", **values):
    return {**dict.fromkeys(COLUMNS), "code": code, spec.TIME: str(time), "product_name": name, spec.NUTRIENTS[0]: "12", **values}


def table(spark, *rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))


def export(*rows, columns=COLUMNS):
    return "\n".join("\t".join(r[c] or "" if r else c for c in columns) for r in (None, *rows)) + "\n"


def silver_codes(store):
    return sorted(r.code for r in store.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA).collect())


@pytest.fixture()
def store(spark, root):
    return LayerStore(spark, root)


def test_each_run_loads_its_own_files(spark, store):
    files = lambda name, body: spark.createDataFrame([(name, body)], "file_name string, body string")
    first, second = files("a", export(product("11", 100))), files("b", export(product("22", 200)))
    jobs.run_pipeline(store, first, at=DAY)
    jobs.run_pipeline(store, second, at=DAY + dt.timedelta(days=1))
    assert silver_codes(store) == ["11", "22"]
    jobs.run_pipeline(store, second, at=DAY + dt.timedelta(days=2))
    assert store.read_appended(spec.BRONZE).count() == 2


def test_a_load_committed_during_a_merge_is_merged_next(spark, store, root):
    jobs.bronze_first_load(store, table(spark, product("11", 100)), DAY)
    last, source = jobs._loads(store), jobs.silver_rows(store.read_appended(spec.BRONZE))
    jobs.bronze_incremental_load(store, table(spark, product("22", 200)), DAY)  # the same stamp, too
    jobs.silver_merge(store, source, last)
    later = LayerStore(spark, root)
    version = jobs.silver_merge_new_loads(later)
    assert silver_codes(later) == ["11", "22"]
    assert jobs.silver_merge_new_loads(later) == jobs.silver_incremental_update(later) == version


def test_a_broken_commit_does_not_block_the_next(spark, store, root):
    rows = table(spark, product("11", 100))
    jobs.bronze_first_load(store, rows, DAY)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{LOG_DIR}/{spec.BRONZE}-v000001/_temporary")
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)
    assert jobs.bronze_incremental_load(LayerStore(spark, root), table(spark, product("22", 200)), DAY).appended == 1


def test_a_plain_write_keeps_the_high_water_mark(spark, store):
    rows = table(spark, product("11", 100), product("22", 200))
    store.write(spec.BRONZE, jobs._stamp(rows, DAY), "Overwrite", "WRITE", DAY)
    assert jobs.committed_high_watermark(store) == 200
    assert jobs.bronze_incremental_load(store, rows, DAY).appended == 0


def test_new_columns_of_a_later_load_are_kept(spark, store):
    jobs.bronze_first_load(store, spark.createDataFrame([("11", "100")], "code string, last_modified_t string"), DAY)
    more = spark.createDataFrame([("22", "200", "x")], "code string, last_modified_t string, origin string")
    jobs.bronze_incremental_load(store, more, DAY)
    assert {(r.code, r.origin) for r in store.read_appended(spec.BRONZE).collect()} == {("11", None), ("22", "x")}


def test_long_fields_marks_and_carriage_returns(spark):
    rows = [product("11", 100, "x" * 200_000), product("22", 200, "left\rright")]
    files = spark.createDataFrame([("a", "﻿" + export(*rows)), ("b", export(product("33", 1), columns=COLUMNS[::-1]))], "file_name string, body string")
    found = {r.code: r.product_name for r in parse_export_files(files).collect()}
    assert found == {"11": "x" * 200_000, "22": "left\rright", "33": "Oat drink"}


def test_stored_files_are_parsed_by_several_tasks(spark):
    files = spark.createDataFrame([(f"f{i}", export(product(str(i), i))) for i in range(64)], "file_name string, body string").coalesce(1)
    assert parse_export_files(files).selectExpr("spark_partition_id() p").distinct().count() > 1


def test_dump_files_with_different_column_orders(spark, store, tmp_path):
    (tmp_path / "a.tsv").write_text(export(product("11", 100, "\ue00d left\rright")))
    with gzip.open(tmp_path / "b.tsv.gz", "wt") as f:
        f.write(export(product("22", 200, "Rye bread"), columns=COLUMNS[::-1]))
    jobs.load_dump(store, str(tmp_path), DAY)
    assert {r.code: (r.last_modified_t, r.product_name) for r in store.read_snapshot(spec.SILVER).collect()} == {"11": (100, "\ue00d left\rright"), "22": (200, "Rye bread")}


def test_one_dump_from_storage(spark, store, tmp_path):
    with gzip.open(tmp_path / "dump.tsv.gz", "wt") as f:
        f.write(export(product("0011", 100), product("22", 200), columns=COLUMNS[::-1]))
    jobs.run_from_dump(store, str(tmp_path / "dump.tsv.gz"), DAY)
    assert silver_codes(store) == ["0011", "22"]


def test_values_at_the_edges(spark):
    nutrient = spec.NUTRIENTS[0]
    rows = table(spark, product("11", 100, **{nutrient: "Infinity"}), product("22", "123\n"))
    assert {r.code: r[nutrient] for r in cast_lenient(rows).collect()}["11"] == float("inf")
    assert {r.code: r[spec.TIME] for r in cast_lenient(rows).collect()}["22"] is None
    lasting = table(spark, product("11", 100, **{nutrient: "Infinity", spec.NUTRIENTS[1]: "3"}))
    assert [r[nutrient] for r in valid_rows(lasting).collect()] == [None]
    items = spark.sql("SELECT array(' a', NULL, 'a') AS x").select(distinct_items("x", None).alias("x")).first().x
    assert items == ["a"]


def test_fine_percentiles_are_exact(spark):
    found = column_quantiles(spark.range(1, 200_001).selectExpr("double(id) v"), ["v"], [0.99999, 0.5, 1.0])
    assert {r.p: r.value for r in found.collect()} == {0.99999: 199_998.0, 0.5: 100_000.0, 1.0: 200_000.0}


def test_backfill_appends_what_the_mark_skipped_once(spark, store):
    jobs.bronze_load(store, table(spark, product("1", 100)), DAY)
    late, untimed = product("2", 50), product("3", "oops")
    dump = table(spark, product("1", 100), product("1", 100), late, late, untimed, product("1", 100, name="oat drink"))
    assert jobs.bronze_incremental_load(store, dump, DAY).appended == 0
    version = jobs.bronze_backfill(store, dump, DAY)
    assert sorted(r.code for r in store.read_version(spec.BRONZE, version).collect()) == ["1", "2", "2", "3"]
    assert jobs.bronze_backfill(store, dump, DAY) is None
