"""Streaming jobs: restarts neither lose nor repeat input, and results equal the batch rules."""

import gzip

from pyspark.sql import functions as F

from larder import spec
from larder.plans.cleaning import silver_rows
from larder.sources.delimited import parse_export_files
from larder.sources.lakehouse import LayerStore
from larder.streaming.counts import RESULT_TABLE, start_grade_country_counts, grade_country_rows
from larder.streaming.ingest import start_export_ingest
from larder.streaming.silver import start_dump_to_silver


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_export_ingest_resumes_without_repeats(spark, root, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.1/export_files.parquet").orderBy("file_id").collect()
    landing, ckpt, store = tmp_path / "landing", f"{root}/ckpt", LayerStore(spark, f"{root}/tables")
    landing.mkdir()
    for i, f in enumerate(files):
        if i % 2:
            (landing / (f.file_name + ".gz")).write_bytes(gzip.compress(f.body.encode("utf-8")))
        else:
            (landing / f.file_name).write_text(f.body, encoding="utf-8")
        start_export_ingest(spark, str(landing), store, ckpt, silver=True).awaitTermination()
    # After a crash the last batch runs again: its commit in the checkpoint is missing then.
    last = max((tmp_path / root.removeprefix("file:") / "ckpt/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    start_export_ingest(spark, str(landing), store, ckpt, silver=True).awaitTermination()
    got = store.read_appended(spec.BRONZE)
    want = parse_export_files(spark.createDataFrame([(f.file_name, f.body) for f in files], "file_name string, body string"))
    assert rows_of(got.drop(spec.INGEST_TIME)) == rows_of(want)
    assert got.select("file_name", spec.INGEST_TIME).distinct().count() == len(files)
    assert rows_of(store.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)) == rows_of(silver_rows(want))


def test_small_files_that_wait_together_become_one_load(spark, root, tmp_path):
    for i in range(5):  # made up for the test
        (tmp_path / f"export-{i}.tsv").write_text(f"code\tproduct_name\tlast_modified_t\tfat_100g\n{i}\tOat drink\t{i}\t1\n")
    store = LayerStore(spark, f"{root}/tables")
    start_export_ingest(spark, str(tmp_path), store, f"{root}/ckpt", silver=True).awaitTermination()
    assert len(store.commits(spec.BRONZE)) == len(store.commits(spec.SILVER)) == 1
    assert sorted(r.code for r in store.read_snapshot(spec.SILVER).collect()) == list("01234")


def _small_dump(spark, root):
    """Four landed files with one valid row each, made up for the test."""
    names = [*spec.KEPT_COLUMNS]
    values = {"code": "cast(id as string)", "product_name": "'Oat drink'", spec.TIME: "'100'", spec.GRADE: "'a'", "countries_en": "'France'"}
    rows = spark.range(4, numPartitions=4).selectExpr(*(f"{values.get(c, 'cast(null as string)')} as {c}" for c in names))
    rows.write.parquet(f"{root}/landing")
    return rows.schema


def test_small_dump_files_are_merged_into_silver_at_once(spark, root):
    store = LayerStore(spark, f"{root}/tables")
    start_dump_to_silver(spark, f"{root}/landing", _small_dump(spark, root), store, f"{root}/ckpt").awaitTermination()
    assert [c["rows"] for c in store.commits(spec.SILVER)] == [4]


def test_small_dump_files_are_counted_at_once(spark, root):
    store = LayerStore(spark, f"{root}/tables")
    start_grade_country_counts(spark, f"{root}/landing", _small_dump(spark, root), store, f"{root}/ckpt").awaitTermination()
    assert len(store.commits(RESULT_TABLE)) == 1
    assert rows_of(store.read_snapshot(RESULT_TABLE)) == [("France", "a", 4)]


def _waves(spark, data_dir):
    dump = spark.read.parquet(f"{data_dir}/odd/product_dump.parquet")
    return dump, dump.randomSplit([0.5, 0.5], seed=3)


def test_dump_to_silver_stream_equals_batch_silver(spark, root, data_dir):
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    store = LayerStore(spark, f"{root}/tables")
    dump, waves = _waves(spark, data_dir)
    for part in waves:
        part.repartition(3).write.mode("append").parquet(landing)
        start_dump_to_silver(spark, landing, dump.schema, store, ckpt, files_per_batch=2).awaitTermination()
    got = store.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)
    want = silver_rows(dump.select(*spec.KEPT_COLUMNS))
    assert rows_of(got) == rows_of(want)


def test_grade_country_stream_counts_every_valid_row_once(spark, root, data_dir):
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    store = LayerStore(spark, f"{root}/tables")
    dump, waves = _waves(spark, data_dir)
    for part in waves:
        part.repartition(2).write.mode("append").parquet(landing)
        start_grade_country_counts(spark, landing, dump.schema, store, ckpt).awaitTermination()
    got = store.read_snapshot(RESULT_TABLE)
    want = grade_country_rows(dump).groupBy("country", spec.GRADE).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    assert rows_of(got) == rows_of(want)
