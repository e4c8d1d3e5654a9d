"""Batch jobs of the catalogue lakehouse: dump -> bronze -> silver -> gold.

Each job reads committed tables from a ``LayerStore``, writes its result as a new
version and commits only after the data is written, so a crash at any point leaves
the previous committed state readable and a rerun heals it:

* bronze loads append the dump rows newer than the committed high-water mark;
* the silver merge rebuilds the newest valid revision per code from committed bronze
  and upserts it into the last silver snapshot;
* gold tables are rebuilt from the current silver snapshot.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder import spec
from larder.functions.text import row_fingerprint
from larder.operators.clean import cast_lenient, conform_schema, select_columns
from larder.operators.gold import brand_nutrition_profile, grade_by_country, top_ingredients_by_grade
from larder.operators.incremental import high_watermark_value, row_time, stamp_ingest_time
from larder.operators.merge import merge_newest, upsert, upsert_metrics
from larder.operators.sketches import column_profiles, drift
from larder.plans.cleaning import TIE_COLUMNS, newest_silver_rows, silver_rows, valid_rows
from larder.sources.delimited import list_files, parse_export_files, read_delimited
from larder.sources.lakehouse import LayerStore, live_commits
from larder.sources.staging import finished_stage, stage_parquet

LOAD_INSTANT_CONF = "spark.larder.loadInstant"
GOLD_TABLES = ["gold_brand_nutrition_profile", "gold_grade_by_country", "gold_top_ingredients_by_grade"]


def load_instant(spark: SparkSession, at: dt.datetime | None = None) -> dt.datetime:
    """The instant stamped on a load: ``at``, else the session's configured instant, else now (UTC)."""
    if at is not None:
        return at if at.tzinfo is not None else at.replace(tzinfo=dt.timezone.utc)
    fixed = spark.conf.get(LOAD_INSTANT_CONF, None)
    if fixed:
        value = dt.datetime.fromisoformat(fixed)
        return value if value.tzinfo is not None else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.now(dt.timezone.utc)


def _stamp(df: DataFrame, at: dt.datetime) -> DataFrame:
    return stamp_ingest_time(df, at, spec.INGEST_TIME)


@dataclass
class LoadResult:
    """What a bronze load did: the version written (None when nothing was committed) and row counts."""

    version: int | None
    appended: int
    no_time: int
    at_or_below_mark: int
    mark: int | None


def bronze_first_load(store: LayerStore, rows: DataFrame, at: dt.datetime | None = None) -> LoadResult:
    """Create (or replace) bronze from whole input rows, every row stamped with one instant.

    Bronze takes the columns it is given; ``kept_dump_columns`` projects a full dump.
    """
    at = load_instant(store.spark, at)
    obs = Observation("bronze_first_load")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(row_time(rows, spec.TIME)).alias("max_time"))
    version = store.write(spec.BRONZE, _stamp(observed, at), "Overwrite", "WRITE", at, commit=False)
    metrics = obs.get
    version = store.commit(spec.BRONZE, version, "WRITE", "Overwrite", at, max_time=metrics["max_time"])
    return LoadResult(version, metrics["rows"], 0, 0, None)


def committed_high_watermark(store: LayerStore) -> int | None:
    """The greatest committed bronze row time.

    Incremental and first loads carry their maximum in the commit log, so only other loads
    and attached history are scanned, and only their time column.
    """
    commits = live_commits(store.commits(spec.BRONZE))
    known = [c["max_time"] for c in commits if c.get("max_time") is not None]
    unknown = {c["version"] for c in commits if c.get("max_time") is None}
    if unknown:
        scanned = high_watermark_value(store.read_appended(spec.BRONZE, versions=unknown).select(spec.TIME))
        if scanned is not None:
            known.append(scanned)
    return max(known) if known else None


def bronze_incremental_load(store: LayerStore, rows: DataFrame, at: dt.datetime | None = None) -> LoadResult:
    """Append the dump rows whose time is above the committed high-water mark.

    Rows without a time, or at or below the mark, are skipped even for new codes. The
    skip counts are observed during the write itself (no extra pass over the dump). An
    empty append is not committed, so rerunning with the same dump changes nothing.
    """
    at = load_instant(store.spark, at)
    mark = committed_high_watermark(store)
    kept = rows
    t = row_time(rows, spec.TIME)
    appended = F.lit(True) if mark is None else F.coalesce(t > F.lit(int(mark)), F.lit(False))
    obs = Observation("bronze_incremental_load")
    observed = kept.observe(
        obs,
        F.count_if(appended).alias("appended"),
        F.count_if(~appended & t.isNull()).alias("no_time"),
        F.count_if(~appended & t.isNotNull()).alias("at_or_below_mark"),
        F.max(F.when(appended, t)).alias("max_time"),
    )
    version = store.write(spec.BRONZE, _stamp(observed.filter(appended), at), "Append", "WRITE", at, commit=False)
    metrics = obs.get
    if metrics["appended"] > 0:
        version = store.commit(spec.BRONZE, version, "WRITE", "Append", at, max_time=metrics["max_time"])
        store.record_audit(spec.BRONZE, version, {k: v for k, v in metrics.items() if k != "max_time"})
    else:
        version = None
    return LoadResult(version, metrics["appended"], metrics["no_time"], metrics["at_or_below_mark"], mark)


def derived_from_loads(store: LayerStore, table: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``derive`` makes of the rows of committed bronze, kept in ``table`` load by load.

    Only loads that it does not hold yet are read. ``derive`` must give the same rows for
    several loads at once as for each alone, or rows that can be combined.
    """
    fresh, held = _loads(store), set()
    for c in store.commits(table):
        # Left out are parts of a bronze table that was replaced, and loads that two jobs derived at once.
        if fresh.issuperset(c["consumed"]):
            fresh.difference_update(c["consumed"])
            held.add(c["version"])
    if fresh or not held:
        held.add(store.write(table, derive(store.read_appended(spec.BRONZE, versions=fresh)), "Append", consumed=fresh))
    return store.read_appended(table, versions=held)


def bronze_backfill(store: LayerStore, rows: DataFrame, at: dt.datetime | None = None) -> int | None:
    """Append the rows that committed bronze lacks, whatever their time; the new version, or None.

    It recovers what the high-water mark skips: late revisions and rows without a time.
    Rows are compared in all their columns as text, NULL equal to NULL, by fingerprints that
    are kept for each load, so old loads are not read again. A missing row
    that ``rows`` repeats is appended each time; a second run appends nothing.
    """
    at = load_instant(store.spark, at)
    prints = lambda df: df.select(row_fingerprint(rows.columns).alias("_print"))
    # The table's name says which columns it compares.
    table = f"bronze_fingerprints_{zlib.crc32(','.join(rows.columns).encode()):08x}"
    held = derived_from_loads(store, table, lambda df: prints(df).distinct())
    obs = Observation("bronze_backfill")
    missing = rows.withColumn("_print", row_fingerprint(rows.columns)).join(held, "_print", "left_anti").drop("_print")
    missing = missing.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(row_time(rows, spec.TIME)).alias("max_time"))
    version = store.write(spec.BRONZE, _stamp(missing, at), "Append", "WRITE", at, commit=False)
    if not obs.get["rows"]:
        return None
    return store.commit(spec.BRONZE, version, "WRITE", "Append", at, max_time=obs.get["max_time"])


def nutrient_drift(store: LayerStore) -> DataFrame:
    """Median and 95th percentile of each nutrient per bronze load, and over all loads up to it.

    Every load's profile is computed once and kept; loads that share a stamp count as one.
    """
    stamp = F.col(spec.INGEST_TIME).alias("load_stamp")
    numbers = lambda df: cast_lenient(df, doubles=spec.NUTRIENTS, longs=()).select(stamp, *spec.NUTRIENTS)
    profiles = derived_from_loads(store, "bronze_nutrient_profiles", lambda df: column_profiles(numbers(df), spec.NUTRIENTS, "load_stamp", "nutrient"))
    stamps = sorted({c["stamp_us"] for c in live_commits(store.commits(spec.BRONZE)) if c["stamp_us"] is not None})
    grid = store.spark.createDataFrame([(s, n) for s in stamps for n in spec.NUTRIENTS], "us long, nutrient string")
    return drift(profiles, grid.select(F.timestamp_micros("us").alias("load_stamp"), "nutrient"), "load_stamp", "nutrient", {"median": 0.5, "p95": 0.95})


def bronze_load(store: LayerStore, rows: DataFrame, at: dt.datetime | None = None) -> LoadResult:
    """First load when bronze has no commit yet, incremental load otherwise."""
    if not store.commits(spec.BRONZE):
        return bronze_first_load(store, rows, at)
    return bronze_incremental_load(store, rows, at)


def kept_dump_columns(dump: DataFrame) -> DataFrame:
    """The 17 columns bronze keeps from a full dump, in bronze order; fails when one is missing."""
    return select_columns(dump, spec.KEPT_COLUMNS, strict=True)


def _loads(store: LayerStore) -> set[int]:
    """The committed bronze loads; taken before bronze is read, so later ones stay new."""
    return {c["version"] for c in live_commits(store.commits(spec.BRONZE))}


def _silver(store: LayerStore) -> tuple[DataFrame | None, int]:
    """The current silver snapshot and its version (None and -1 before the first)."""
    version = store.next_version(spec.SILVER) - 1
    target = store.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)
    return (None if target is None else target.select(*spec.SILVER_COLUMNS)), version


def silver_first_write(store: LayerStore) -> int:
    """Create silver from committed bronze: one typed row per code, replacing any earlier silver."""
    loads = _loads(store)
    source = silver_rows(store.read_appended(spec.BRONZE, versions=loads))
    return store.write(spec.SILVER, source, "Overwrite", "WRITE", consumed=loads)


def silver_merge(store: LayerStore, source: DataFrame, consumed: Collection[int] | None = None) -> int:
    """Upsert ``source`` (one row per code) into the current silver snapshot as a new version.

    ``consumed`` are the bronze loads that ``source`` was built from.
    """
    target, version = _silver(store)
    mode, operation = ("Overwrite", "WRITE") if target is None else (None, "MERGE")
    return store.write(spec.SILVER, upsert(target, source, [spec.KEY]), mode, operation, consumed=consumed, after=version)


def silver_upsert(store: LayerStore) -> int:
    """Merge the newest valid revision of every committed bronze product into silver."""
    loads = _loads(store)
    return silver_merge(store, silver_rows(store.read_appended(spec.BRONZE, versions=loads)), loads)


def silver_upsert_changed(store: LayerStore) -> int:
    """``silver_upsert`` for the products in loads that silver has not consumed; the version that holds them.

    Only those products' revisions are compared, over all of bronze. The first time, every product is merged.
    """
    fresh = {c["version"] for c in _fresh_loads(store)}
    own = [c for c in store.commits(spec.SILVER) if c["consumed"] is not None]
    if not own:
        return silver_upsert(store)
    if not fresh:
        return store.next_version(spec.SILVER) - 1
    loads = _loads(store)
    codes = valid_rows(store.read_appended(spec.BRONZE, versions=fresh)).select(spec.KEY).distinct()
    rows = valid_rows(store.read_appended(spec.BRONZE, versions=loads)).join(codes, spec.KEY, "left_semi")
    return silver_merge(store, newest_silver_rows(rows), fresh)


def silver_upsert_metrics(store: LayerStore) -> DataFrame:
    """What the silver merge would do: source rows, rows updated, inserted and copied."""
    source = silver_rows(store.read_appended(spec.BRONZE))
    target = store.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)
    if target is None:
        target = store.spark.createDataFrame([], spec.SILVER_SCHEMA)
    return upsert_metrics(target, source, [spec.KEY])


def _fresh_loads(store: LayerStore) -> list[dict]:
    """Bronze loads that silver has not consumed (all of them when silver has no commit).

    Silver's own commits name the loads that went into them, and those of a stream name
    none. Attached silver names none either, so it is taken to hold what was committed before it.
    """
    silver, bronze = store.commits(spec.SILVER), live_commits(store.commits(spec.BRONZE))
    consumed = {v for c in silver for v in c["consumed"] or ()}
    last = max((c["committed_us"] for c in silver if not c["location"]), default=None)
    return [c for c in bronze if c["version"] not in consumed and (last is None or c["committed_us"] > last)]


def new_bronze_since_silver(store: LayerStore) -> DataFrame:
    """Committed bronze rows that silver has not consumed, read from their own loads only."""
    return store.read_appended(spec.BRONZE, versions={c["version"] for c in _fresh_loads(store)})


def _current_silver(store: LayerStore) -> int | None:
    """Silver's version when nothing new has to be merged into it, else None."""
    silver = store.commits(spec.SILVER)
    return silver[-1]["version"] if silver and not _fresh_loads(store) else None


def silver_incremental_update(store: LayerStore) -> int:
    """Merge into silver only the bronze loads that it has not consumed; the version that holds them."""
    current, fresh = _current_silver(store), {c["version"] for c in _fresh_loads(store)}
    return current if current is not None else silver_merge(store, silver_rows(store.read_appended(spec.BRONZE, versions=fresh)), fresh)


def silver_refresh_run(store: LayerStore, dump: DataFrame, at: dt.datetime | None = None) -> tuple[LoadResult, int]:
    """One batch run: append new dump rows to bronze and commit, then merge silver and commit."""
    load = bronze_load(store, kept_dump_columns(dump), at)
    return load, silver_upsert(store)


def silver_merge_new_loads(store: LayerStore) -> int:
    """Merge into silver the bronze loads that it has not consumed, newest wins.

    Only the new loads are read. Per code the newest valid revision is kept (ties by the
    silver columns); because that rule is a minimum over a total order, the result equals
    a full rebuild from all bronze whenever silver was built by the same rule, late
    backfills included: an older revision never replaces a newer one.
    """
    current, fresh = _current_silver(store), {c["version"] for c in _fresh_loads(store)}
    if current is not None:
        return current
    return offer_to_silver(store, store.read_appended(spec.BRONZE, versions=fresh), consumed=fresh)


def offer_to_silver(store: LayerStore, rows: DataFrame, consumed: Collection[int] | None = None, batch: str | None = None) -> int:
    """Merge raw rows into silver where they hold a newer valid revision of their product; the new version."""
    target, version = _silver(store)
    merged = conform_schema(merge_newest(target, silver_rows(rows), spec.KEY, spec.TIME, TIE_COLUMNS), spec.SILVER_SCHEMA)
    mode, operation = ("Overwrite", "WRITE") if target is None else (None, "MERGE")
    return store.write(spec.SILVER, merged, mode, operation, consumed=consumed, after=version, batch=batch)


def silver_refresh_incremental(store: LayerStore, dump: DataFrame, at: dt.datetime | None = None) -> tuple[LoadResult, int]:
    """One batch run whose cost follows the new data, not the whole history: append new
    dump rows to bronze, then merge only the new loads into silver (newest wins)."""
    load = bronze_load(store, kept_dump_columns(dump), at)
    return load, silver_merge_new_loads(store)


def stage_export_files(files: DataFrame, dest: str, refresh: bool = False) -> DataFrame:
    """Parse export files (every kept column required) and stage their records as Parquet."""
    records = parse_export_files(files, spec.KEPT_COLUMNS, require_all=True).drop("file_name")
    return stage_parquet(records, dest, refresh=refresh)


def run_from_export_files(
    store: LayerStore,
    files: DataFrame,
    refresh: bool = True,
    at: dt.datetime | None = None,
) -> tuple[LoadResult, int]:
    """The end-to-end entry point: stage the export files, load bronze, merge silver.

    Without ``refresh`` an earlier stage is used again, whatever ``files`` holds.
    """
    staged = stage_export_files(files, f"{store.root}/_stage", refresh=refresh)
    return silver_refresh_run(store, staged, at)


@dataclass
class DumpRun:
    """What a run did with a dump: whether it was staged anew, the rows staged, the bronze load and silver's version."""

    restaged: bool
    staged_rows: int
    load: LoadResult
    silver: int


def load_dump(store: LayerStore, paths: str | Sequence[str], at: dt.datetime | None = None, incremental: bool = False) -> DumpRun:
    """Load a catalogue dump, one or more files, through a staged copy and bronze into silver.

    The copy of an earlier run is used again if the files are the same, which their paths,
    sizes and modification times tell; a newer dump is staged anew.
    """
    spark, dest = store.spark, f"{store.root}/_stage"
    files = list_files(spark, paths).select(F.sort_array(F.collect_list(F.concat_ws("|", "path", "length", "modified_us"))).alias("f"))
    source = files.select(F.sha2(F.array_join("f", "\n"), 256)).first()[0]
    restaged = finished_stage(spark, dest, source) is None
    staged = stage_parquet(read_delimited(spark, paths).drop("file_name"), dest, source=source) if restaged else spark.read.parquet(finished_stage(spark, dest, source))
    load, silver = (silver_refresh_incremental if incremental else silver_refresh_run)(store, staged, at)
    return DumpRun(restaged, staged.count(), load, silver)


def run_from_dump(store: LayerStore, paths: str | Sequence[str], at: dt.datetime | None = None, incremental: bool = False) -> DataFrame:
    """A catalogue dump to gold: ``load_dump``, then the gold tables; their names, versions and rows."""
    load_dump(store, paths, at, incremental)
    return gold_refresh(store)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The three gold aggregates over a silver snapshot."""
    return {
        "gold_brand_nutrition_profile": brand_nutrition_profile(silver),
        "gold_grade_by_country": grade_by_country(silver),
        "gold_top_ingredients_by_grade": top_ingredients_by_grade(silver),
    }


def gold_refresh(store: LayerStore) -> DataFrame:
    """Rebuild every gold table from the current silver snapshot; returns (table_name, version, rows)."""
    silver = store.read_snapshot(spec.SILVER, spec.SILVER_SCHEMA)
    if silver is None:
        raise ValueError("silver has no committed version yet")
    out = []
    for name, df in gold_tables(silver).items():
        obs = Observation(name)
        version = store.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")), "Overwrite", "WRITE")
        out.append((name, version, obs.get["rows"]))
    return store.spark.createDataFrame(out, "table_name string, version bigint, rows bigint")


def run_pipeline(
    store: LayerStore,
    files: DataFrame,
    refresh: bool = True,
    at: dt.datetime | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Export files to gold in one run: stage, load bronze, merge silver, rebuild gold.

    Each layer commits before the next one starts, so a run that stops midway is
    completed by simply running it again. ``incremental`` merges only the new bronze
    loads into silver (newest wins) instead of rebuilding from all of bronze.
    """
    if incremental:
        staged = stage_export_files(files, f"{store.root}/_stage", refresh=refresh)
        silver_refresh_incremental(store, staged, at)
    else:
        run_from_export_files(store, files, refresh=refresh, at=at)
    return gold_refresh(store)
