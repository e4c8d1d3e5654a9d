"""Named catalogue queries over a folder of tables, one function per query.

Every function takes a SparkSession and the folder that holds the catalogue tables
(``product_dump``, ``export_files``, ``bronze_products``, ``silver_products`` and
``commit_log`` as Parquet) and returns a DataFrame. Jobs that write (bronze loads,
silver merges, gold tables, the quarantine) write into a fresh store under the
session's checkpoint directory, with the folder's bronze, silver and commit log
attached read-only, and return what they wrote read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import spec
from larder.functions import clean_tags, enum_value, epoch_year, lenient_long
from larder.operators import gold, profile
from larder.operators.clean import (
    cast_lenient as cast_lenient_op,
    drop_empty_rows as drop_empty_rows_op,
    filter_ranges as filter_ranges_op,
    nullify_sentinels as nullify_sentinels_op,
    require_non_empty as require_non_empty_op,
    row_null_ratio as row_null_ratio_op,
    select_columns as select_columns_op,
)
from larder.operators.dedup import latest_per_key
from larder.operators.incremental import high_watermark, late_revisions, watermark_reasons, high_watermark_value
from larder.operators.merge import reconcile
from larder.plans import cleaning, jobs
from larder.sources.delimited import audit_files, land_files, parse_export_files
from larder.sources.lakehouse import LayerStore, committed_rows, conform_log, scratch_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A catalogue table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dump(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "product_dump")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "silver_products")


def store(spark: SparkSession, folder: str) -> LayerStore:
    """A fresh store continuing the folder's bronze, silver and commit-log history."""
    base = folder.rstrip("/")
    return LayerStore(
        spark,
        scratch_root(spark),
        attached={spec.BRONZE: f"{base}/bronze_products.parquet", spec.SILVER: f"{base}/silver_products.parquet"},
        attached_log=f"{base}/commit_log.parquet",
    )


def committed_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of committed loads only."""
    return committed_rows(table(spark, folder, "bronze_products"), conform_log(table(spark, folder, "commit_log")))


def _cast_nutrients(df: DataFrame) -> DataFrame:
    return cast_lenient_op(df, doubles=spec.NUTRIENTS, longs=())


def _cleaned_named(df: DataFrame) -> DataFrame:
    """Dump rows after the sentinel rule that keep a code and a name."""
    return require_non_empty_op(nullify_sentinels_op(df))


# ---- row-level cleaning of the dump ---------------------------------------------------

def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 kept columns in bronze order; fails when one is missing."""
    return select_columns_op(dump(spark, folder), spec.KEPT_COLUMNS, strict=True)


def require_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows with a non-empty code and product name."""
    return require_non_empty_op(dump(spark, folder), [spec.KEY, spec.NAME])


def nullify_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column with placeholder values turned into NULL."""
    return nullify_sentinels_op(dump(spark, folder))


def cast_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Code, the time as bigint and the seven nutrients as doubles, malformed values NULL."""
    return cast_lenient_op(dump(spark, folder)).select(spec.KEY, spec.TIME, *spec.NUTRIENTS)


def filter_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose nutrients are NULL or within their per-100 g bounds."""
    return filter_ranges_op(_cast_nutrients(dump(spark, folder))).select(spec.KEY, spec.TIME, *spec.NUTRIENTS)


def filter_quantile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no nutrient above that nutrient's exact 99th percentile."""
    casted = _cast_nutrients(dump(spark, folder)).select(spec.KEY, spec.TIME, *spec.NUTRIENTS)
    return profile.filter_quantile_outliers(casted, spec.NUTRIENTS, 0.99)


def row_null_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: missing descriptive columns (all but code and name) and their share."""
    return row_null_ratio_op(nullify_sentinels_op(dump(spark, folder)), keep=[spec.KEY, spec.NAME])


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that hold a value beyond their code and name, after the sentinel rule."""
    return drop_empty_rows_op(nullify_sentinels_op(dump(spark, folder)))


def normalize_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Code and the grade reduced to a lower-case letter a to e, or NULL."""
    return dump(spark, folder).select(spec.KEY, enum_value(spec.GRADE, spec.GRADES).alias(spec.GRADE))


def parse_ingredient_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Code and the ingredient list as an array without language prefixes."""
    return dump(spark, folder).select(spec.KEY, clean_tags(spec.TAGS).alias(spec.TAGS))


def latest_per_code_keep_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's newest revisions, every row tied at the newest time kept."""
    df = dump(spark, folder)
    timed = df.withColumn("_t", lenient_long(spec.TIME))
    return latest_per_key(timed, [spec.KEY], "_t", ties="keep").select(*df.columns)


def latest_per_code_first(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one newest revision per code; ties go to the least row by the other columns."""
    df = dump(spark, folder)
    timed = df.withColumn("_t", lenient_long(spec.TIME))
    others = [c for c in df.columns if c != spec.KEY]
    return latest_per_key(timed, [spec.KEY], "_t", ties="first", tie_columns=others).select(*df.columns)


# ---- sampling and previews --------------------------------------------------------------

def sample_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a repeatable 1% sample of codes (md5 of '42:<code>')."""
    return profile.sample_by_key(dump(spark, folder), spec.KEY, 0.01, 42)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of rows."""
    return profile.sample_rows(dump(spark, folder), 0.01, 42)


def preview_names(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten named rows by code (NULLs last) then name."""
    return profile.preview(dump(spark, folder), [spec.KEY, spec.NAME], 10, non_null=spec.NAME)


# ---- profiling of the dump --------------------------------------------------------------

def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the dump."""
    return profile.table_summary(dump(spark, folder))


def column_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share per dump column after the sentinel rule."""
    return profile.column_null_rates(nullify_sentinels_op(dump(spark, folder)))


def column_null_rates_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share per dump column estimated from a 1% row sample."""
    return profile.column_null_rates(nullify_sentinels_op(profile.sample_rows(dump(spark, folder), 0.01, 42)))


def silver_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share per silver column."""
    return profile.column_null_rates(silver(spark, folder))


def _nutrient_input(spark: SparkSession, folder: str) -> DataFrame:
    return _cast_nutrients(_cleaned_named(dump(spark, folder))).select(*spec.NUTRIENTS)


def nutrient_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p25, p50, p75, p95 and p99 of each nutrient among named, coded rows."""
    return profile.column_quantiles(_nutrient_input(spark, folder), spec.NUTRIENTS, spec.PROFILE_PERCENTILES, exact=True)


def nutrient_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same percentiles from mergeable sketches with 1% relative rank error."""
    return profile.column_quantiles(
        _nutrient_input(spark, folder), spec.NUTRIENTS, spec.PROFILE_PERCENTILES, exact=False, relative_error=0.01
    )


def duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows, distinct codes (NULL is one), surplus rows and their share."""
    return profile.duplicate_stats(dump(spark, folder), [spec.KEY])


def duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes held by several rows, with row count and oldest and newest time."""
    df = dump(spark, folder)
    return profile.duplicate_keys(df.select(spec.KEY, lenient_long(spec.TIME).alias(spec.TIME)), [spec.KEY], spec.TIME)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of six categorical columns after the sentinel rule."""
    return profile.distinct_counts(nullify_sentinels_op(dump(spark, folder)), spec.CATEGORICAL_COLUMNS)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of the same distinct counts."""
    return profile.approx_distinct_counts(nullify_sentinels_op(dump(spark, folder)), spec.CATEGORICAL_COLUMNS)


def grade_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each raw grade value, NULL included."""
    return profile.value_counts(dump(spark, folder), spec.GRADE)


def _in_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    return filter_ranges_op(_cast_nutrients(_cleaned_named(dump(spark, folder))))


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent whole brand values among cleaned rows."""
    return profile.top_values(_in_range_rows(spark, folder), "brands", 10)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent whole category values among cleaned rows."""
    return profile.top_values(_in_range_rows(spark, folder), "categories_en", 10)


def modification_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest modification time as UTC date-times."""
    df = dump(spark, folder)
    return profile.time_range(df.select(lenient_long(spec.TIME).alias("t")), "t")


def counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per UTC year of last modification; untimed rows form the NULL year."""
    df = dump(spark, folder)
    return profile.counts_by_year(df.select(lenient_long(spec.TIME).alias("t")), "t")


def profile_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration profile of the dump as one long report (section, item, metric, value)."""
    from larder.plans.report import profile_report

    return profile_report(dump(spark, folder))


# ---- gold ---------------------------------------------------------------------------------

def _write_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new committed table in a fresh store and read it back."""
    st = LayerStore(spark, scratch_root(spark))
    version = st.write(name, df, "Overwrite", "WRITE")
    return spark.read.parquet(st.data_path(name, version))


def brand_nutrition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and country with at least 5 products: nutrient means and mean grade score."""
    return _write_table(spark, "gold_brand_nutrition_profile", gold.brand_nutrition_profile(silver(spark, folder)))


def brand_nutrition_profile_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand across countries with at least 5 products: nutrient means and grade score."""
    return gold.brand_nutrition_profile(silver(spark, folder), by_country=False)


def brand_rankings_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best brands of each country by mean grade score, among brand-country pairs
    with at least 5 products."""
    return gold.rank_brands_by_country(gold.brand_nutrition_profile(silver(spark, folder)), 10)


def grade_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Products per country and grade."""
    return _write_table(spark, "gold_grade_by_country", gold.grade_by_country(silver(spark, folder)))


def top_ingredients_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """For each grade, the ten ingredients found in the most products."""
    return _write_table(spark, "gold_top_ingredients_by_grade", gold.top_ingredients_by_grade(silver(spark, folder)))


def nutrient_means_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Products and nutrient means per grade (NULL its own group)."""
    return gold.nutrient_means_by_grade(silver(spark, folder))


def country_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Products per country item."""
    return gold.item_frequency(silver(spark, folder), "countries_en", "country")


def ingredient_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Products per ingredient item."""
    return gold.item_frequency(silver(spark, folder), spec.TAGS, "ingredient", sep=None)


def ingredient_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredients that at least five products hold together, and how much more often than by chance."""
    return gold.item_pairs(silver(spark, folder), spec.TAGS, "ingredient")


def brand_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand spelling of the dump with the most used spelling of that brand."""
    return gold.item_spellings(nullify_sentinels_op(dump(spark, folder).select("brands")), "brands", "brand")


def label_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Products per label item."""
    return gold.item_frequency(silver(spark, folder), "labels_en", "label")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three gold tables from the current silver snapshot."""
    return jobs.gold_refresh(store(spark, folder))


# ---- export files -------------------------------------------------------------------------

def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every export file: file name and the 17 kept columns by header name."""
    return parse_export_files(table(spark, folder, "export_files"), spec.KEPT_COLUMNS)


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: header width, missing kept columns, records, short, long and multi-line records."""
    landed = f"{scratch_root(spark)}/exports"
    land_files(table(spark, folder, "export_files"), landed)
    return audit_files(spark, landed)


def stage_dump(spark: SparkSession, folder: str, dest: str | None = None, refresh: bool = False) -> DataFrame:
    """The export records staged as snappy Parquet under ``dest`` (default: a new folder), reused by later runs unless refreshed."""
    return jobs.stage_export_files(table(spark, folder, "export_files"), dest or f"{scratch_root(spark)}/stage", refresh)


def run_from_export_files(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Stage the export files, append their new rows to bronze, merge silver; the new silver."""
    st = store(spark, folder)
    jobs.run_from_export_files(st, table(spark, folder, "export_files"), at=at)
    return st.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)


# ---- bronze -------------------------------------------------------------------------------

def bronze_read_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as of its last commit: rows of loads that never committed stay invisible."""
    return store(spark, folder).read_appended(spec.BRONZE)


def bronze_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest committed bronze time, compared as numbers."""
    return high_watermark(committed_bronze(spark, folder))


def bronze_first_load(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """A new bronze table from the whole dump, every row stamped with one load instant."""
    st = store(spark, folder)
    jobs.bronze_first_load(st, jobs.kept_dump_columns(dump(spark, folder)), at)
    return st.read_appended(spec.BRONZE)


def bronze_incremental_load(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """The dump rows appended to bronze because their time is above the committed mark."""
    st = store(spark, folder)
    result = jobs.bronze_incremental_load(st, jobs.kept_dump_columns(dump(spark, folder)), at)
    return st.read_version(spec.BRONZE, result.version)


def backfill_skipped_revisions(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """The dump rows that bronze still lacks after an incremental load, appended to it."""
    st, rows = store(spark, folder), jobs.kept_dump_columns(dump(spark, folder))
    jobs.bronze_incremental_load(st, rows, at)
    version = jobs.bronze_backfill(st, rows, at)
    return st.read_version(spec.BRONZE, version) if version is not None else st.read_appended(spec.BRONZE).limit(0)


def nutrient_drift_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each nutrient's median and 95th percentile per bronze load, and over all loads so far."""
    return jobs.nutrient_drift(store(spark, folder))


def watermark_skips(spark: SparkSession, folder: str) -> DataFrame:
    """How an incremental load treats every dump row: appended, no_time or at_or_below_mark."""
    mark = high_watermark_value(committed_bronze(spark, folder))
    return watermark_reasons(dump(spark, folder), mark)


def late_revisions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed load: rows, untimed rows and rows no newer than earlier loads' maximum."""
    return late_revisions(committed_bronze(spark, folder))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed write with the number of bronze rows it added."""
    log = conform_log(table(spark, folder, "commit_log")).dropDuplicates(["table_name", "version"])
    counts = (
        table(spark, folder, "bronze_products")
        .groupBy(F.col(spec.INGEST_TIME).alias("load_stamp"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = log.join(counts, on="load_stamp", how="left")
    return joined.select(
        "table_name",
        "version",
        "committed_at",
        "operation",
        "write_mode",
        F.when(F.col("table_name") == spec.BRONZE, F.coalesce(F.col("_rows"), F.lit(0))).cast("long").alias("rows_added"),
    )


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of committed bronze and of silver."""
    bronze = profile.table_summary(committed_bronze(spark, folder)).select(F.lit("bronze").alias("layer"), "*")
    silv = profile.table_summary(silver(spark, folder)).select(F.lit("silver").alias("layer"), "*")
    return bronze.unionByName(silv)


# ---- bronze to silver ---------------------------------------------------------------------

def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's newest valid revisions from committed bronze, typed, ties kept."""
    return cleaning.clean_products(committed_bronze(spark, folder))


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted revision time of each code in committed bronze (rows passing cleaning
    steps 1 to 7 with a time), valid until the code's next revision time (NULL for the
    newest), with the number of rows at that time."""
    from larder.operators.history import validity_intervals

    accepted = cleaning.valid_rows(committed_bronze(spark, folder))
    return validity_intervals(accepted, spec.KEY, spec.TIME)


def grade_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Products per grade as the catalogue stood at the end of each UTC year with a revision."""
    from larder.operators.history import value_counts_by_year

    # The first second of year 1 and the last of year 9999.
    accepted = cleaning.valid_rows(committed_bronze(spark, folder)).filter(F.col(spec.TIME).between(-62135596800, 253402300799))
    dated = accepted.withColumn("year", epoch_year(spec.TIME).cast("int"))
    newest = latest_per_key(dated, [spec.KEY, "year"], spec.TIME, ties="first", tie_columns=cleaning.TIE_COLUMNS)
    return value_counts_by_year(newest, spec.KEY, "year", spec.GRADE, spec.GRADES)


def reconcile_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose silver rows are missing, outdated or different from what committed bronze gives."""
    found = reconcile(silver(spark, folder), cleaning.silver_rows(committed_bronze(spark, folder)), spec.KEY, spec.TIME)
    return found.withColumnsRenamed({"source_t": "bronze_t", "target_t": "silver_t", "target_rows": "silver_rows"})


def silver_first_write(spark: SparkSession, folder: str) -> DataFrame:
    """A new silver table from committed bronze: one conformed row per code."""
    st = store(spark, folder)
    jobs.silver_first_write(st)
    return st.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after merging the newest valid revision of every committed bronze product."""
    st = store(spark, folder)
    jobs.silver_upsert(st)
    return st.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)


def silver_upsert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, rows updated, inserted and copied by the silver merge."""
    return jobs.silver_upsert_metrics(store(spark, folder))


def silver_refresh_run(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Silver after one batch run: new dump rows to bronze, then the merge."""
    st = store(spark, folder)
    jobs.silver_refresh_run(st, dump(spark, folder), at)
    return st.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)


def silver_refresh_incremental(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Silver after a run that costs what the new data costs: new dump rows go to bronze,
    then only loads committed since silver's last write are merged, newest revision wins."""
    st = store(spark, folder)
    jobs.silver_refresh_incremental(st, dump(spark, folder), at)
    return st.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)


def silver_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after merging only the bronze loads committed since silver's last write."""
    st = store(spark, folder)
    jobs.silver_incremental_update(st)
    return st.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Committed bronze rows cleaning rejects, with the first rule each fails; written to quarantine."""
    rejects = cleaning.cleaning_rejects(committed_bronze(spark, folder))
    return _write_table(spark, "quarantine_products", rejects)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return cleaning.cleaning_funnel(committed_bronze(spark, folder))
