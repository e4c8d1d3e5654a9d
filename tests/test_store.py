"""Layer store: commits, crash leftovers, retries and reruns.

The product rows built here are made up for the tests.
"""

import datetime as dt

from larder import spec
from larder.plans import jobs
from larder.sources.lakehouse import LayerStore

SCHEMA = ", ".join(f"{c} string" for c in spec.KEPT_COLUMNS)


def rows(spark, items):
    out = []
    for code, t, name in items:
        d = {c: None for c in spec.KEPT_COLUMNS}
        d.update(code=code, last_modified_t=t, product_name=name, brands="Acme")
        out.append(tuple(d[c] for c in spec.KEPT_COLUMNS))
    return spark.createDataFrame(out, SCHEMA)


def test_crashed_load_stays_invisible_and_a_retry_replaces_it(spark, root):
    store = LayerStore(spark, root)
    jobs.bronze_first_load(store, rows(spark, [("A", "10", "a")]), dt.datetime(2026, 1, 1))
    crashed = jobs._stamp(rows(spark, [("B", "20", "b")]), dt.datetime(2026, 1, 2))
    version = store.write(spec.BRONZE, crashed, "Append", "WRITE", commit=False)
    assert store.read_appended(spec.BRONZE).count() == 1
    retry = jobs.bronze_incremental_load(store, rows(spark, [("C", "30", "c")]), dt.datetime(2026, 1, 3))
    assert retry.version == version
    assert sorted(r.code for r in store.read_appended(spec.BRONZE).collect()) == ["A", "C"]


def test_refresh_run_is_idempotent_and_heals_after_a_crash(spark, root):
    store = LayerStore(spark, root)
    dump = rows(spark, [("A", "10", "a1"), ("A", "20", "a2"), ("B", "5", "b")])
    jobs.silver_refresh_run(store, dump, dt.datetime(2026, 1, 1))
    first = sorted(tuple(r) for r in store.read_snapshot(spec.SILVER).collect())
    jobs.silver_refresh_run(store, dump, dt.datetime(2026, 1, 2))
    assert sorted(tuple(r) for r in store.read_snapshot(spec.SILVER).collect()) == first
    newer = rows(spark, [("A", "30", "a3")])
    jobs.bronze_load(store, jobs.kept_dump_columns(newer), dt.datetime(2026, 1, 3))
    # A crash here, after the bronze commit, is healed by the next run.
    jobs.silver_refresh_run(store, newer, dt.datetime(2026, 1, 4))
    names = {r.code: r.product_name for r in store.read_snapshot(spec.SILVER).collect()}
    assert names == {"A": "a3", "B": "b"}


def test_two_ordered_loads_give_the_same_silver_as_one(spark, root):
    dump = rows(spark, [("A", "10", "a1"), ("A", "20", "a2"), ("B", "5", "b"), ("C", "7", "c")])
    one = LayerStore(spark, f"{root}/one")
    jobs.silver_refresh_run(one, dump, dt.datetime(2026, 1, 1))
    two = LayerStore(spark, f"{root}/two")
    jobs.silver_refresh_run(two, rows(spark, [("A", "10", "a1"), ("B", "5", "b"), ("C", "7", "c")]), dt.datetime(2026, 1, 1))
    jobs.silver_refresh_run(two, dump, dt.datetime(2026, 1, 2))
    assert sorted(map(tuple, one.read_snapshot(spec.SILVER).collect())) == sorted(map(tuple, two.read_snapshot(spec.SILVER).collect()))


def test_gold_refresh_writes_three_tables(spark, root):
    store = LayerStore(spark, root)
    jobs.silver_refresh_run(store, rows(spark, [("A", "10", "a")]), dt.datetime(2026, 1, 1))
    out = {r.table_name: r.rows for r in jobs.gold_refresh(store).collect()}
    assert set(out) == set(jobs.GOLD_TABLES)


def test_history_and_audit_account_for_every_load(spark, root):
    store = LayerStore(spark, root)
    jobs.bronze_first_load(store, rows(spark, [("A", "10", "a"), ("B", "11", "b")]), dt.datetime(2026, 1, 1))
    result = jobs.bronze_incremental_load(store, rows(spark, [("A", "9", "a"), ("C", "12", "c"), ("D", None, "d")]), dt.datetime(2026, 1, 2))
    hist = {r.version: r.rows_added for r in store.history(spec.BRONZE).collect()}
    assert hist == {0: 2, 1: 1}
    audit = store.audit().filter(f"version = {result.version}").collect()[0]
    assert (audit.appended, audit.no_time, audit.at_or_below_mark) == (1, 1, 1)


def test_pipeline_from_files_on_storage(spark, root, data_dir, tmp_path):
    import gzip

    files = spark.read.parquet(f"{data_dir}/sf0.01/export_files.parquet").collect()
    for f in files:
        (tmp_path / (f.file_name + ".gz")).write_bytes(gzip.compress(f.body.encode("utf-8")))
    store = LayerStore(spark, root)
    gold = {r.table_name: r.rows for r in jobs.run_from_dump(store, str(tmp_path), at=dt.datetime(2026, 8, 1)).collect()}
    assert set(gold) == set(jobs.GOLD_TABLES) and all(v > 0 for v in gold.values())
    # Rerunning with the same files stages nothing new, appends nothing and keeps silver.
    before = sorted(map(str, store.read_snapshot(spec.SILVER).collect()))
    run = jobs.load_dump(store, str(tmp_path), at=dt.datetime(2026, 8, 2))
    assert not run.restaged and run.load.version is None and run.load.appended == 0
    assert sorted(map(str, store.read_snapshot(spec.SILVER).collect())) == before
    # Changed files are noticed.
    (tmp_path / (files[0].file_name + ".gz")).write_bytes(gzip.compress((files[0].body + "\n").encode("utf-8")))
    assert jobs.load_dump(store, str(tmp_path)).restaged


def test_incremental_merge_equals_a_full_rebuild_even_with_backfills(spark, root):
    from larder.operators.incremental import stamp_ingest_time
    from larder.plans.cleaning import silver_rows

    loads = [
        rows(spark, [("A", "10", "a1"), ("B", "5", "b1"), ("C", "7", "c")]),
        rows(spark, [("A", "20", "a2"), ("D", "30", "d")]),
        # A late load of older revisions (A at 15 is older than silver's A at 20).
        rows(spark, [("A", "15", "a-old"), ("B", "40", "b2"), ("E", "3", "e")]),
    ]
    store = LayerStore(spark, root)
    for i, d in enumerate(loads):
        at = dt.datetime(2026, 1, 1 + i)
        store.write(spec.BRONZE, stamp_ingest_time(d, at), "Overwrite" if i == 0 else "Append", "WRITE", at)
        jobs.silver_merge_new_loads(store)
    everything = loads[0].unionByName(loads[1]).unionByName(loads[2])
    names = {r.code: r.product_name for r in store.read_snapshot(spec.SILVER).collect()}
    assert names == {"A": "a2", "B": "b2", "C": "c", "D": "d", "E": "e"}
    assert sorted(map(str, store.read_snapshot(spec.SILVER).collect())) == sorted(map(str, silver_rows(everything).collect()))


def test_incremental_merges_record_the_loads_they_consumed(spark, root):
    from larder.operators.incremental import stamp_ingest_time

    store = LayerStore(spark, root)
    for i in range(2):
        at = dt.datetime(2026, 2, 1 + i)
        d = rows(spark, [(f"K{i}", str(10 + i), f"k{i}")])
        store.write(spec.BRONZE, stamp_ingest_time(d, at), "Overwrite" if i == 0 else "Append", "WRITE", at)
    first = jobs.silver_merge_new_loads(store)
    second = jobs.silver_merge_new_loads(store)
    for seen in (store, LayerStore(spark, root)):
        assert [(c["version"], c["consumed"]) for c in seen.commits(spec.SILVER)] == [(first, [0, 1])]
    assert second == first  # nothing new, so silver is not written again


def test_mark_from_the_commit_log_equals_a_scan(spark, root, data_dir):
    from larder.operators.incremental import high_watermark_value
    from larder.plans import queries

    own = LayerStore(spark, f"{root}/own")
    jobs.bronze_first_load(own, rows(spark, [("A", "10", "a"), ("B", None, "b")]), dt.datetime(2026, 3, 1))
    jobs.bronze_incremental_load(own, rows(spark, [("C", "25.7", "c"), ("D", "oops", "d")]), dt.datetime(2026, 3, 2))
    assert jobs.committed_high_watermark(own) == high_watermark_value(own.read_appended(spec.BRONZE)) == 25

    folder = f"{data_dir}/sf0.01"
    mixed = queries.store(spark, folder)
    assert jobs.committed_high_watermark(mixed) == high_watermark_value(mixed.read_appended(spec.BRONZE))
    dump = jobs.kept_dump_columns(queries.dump(spark, folder))
    jobs.bronze_incremental_load(mixed, dump, dt.datetime(2026, 8, 1))
    assert jobs.committed_high_watermark(mixed) == high_watermark_value(mixed.read_appended(spec.BRONZE))


def test_older_versions_and_unreferenced_attempts(spark, root):
    store = LayerStore(spark, root)
    first = store.write("gold_t", spark.createDataFrame([(1,)], "x int"), "Overwrite")
    crashed = store.write("gold_t", spark.createDataFrame([(9,)], "x int"), "Overwrite", commit=False)
    second = store.write("gold_t", spark.createDataFrame([(2,)], "x int"), "Overwrite")
    assert crashed == second
    assert [r.x for r in store.read_snapshot("gold_t").collect()] == [2]
    assert [r.x for r in store.read_snapshot("gold_t", version=first).collect()] == [1]
    leftovers = store.unreferenced("gold_t")
    assert len(leftovers) == 1 and leftovers[0].split("/")[-1].startswith(f"v{second:06d}-")
    assert [r.x for r in spark.read.parquet(leftovers[0]).collect()] == [9]


def test_loads_of_two_writers_are_both_kept(spark, root):
    one, two = LayerStore(spark, root), LayerStore(spark, root)
    jobs.bronze_first_load(one, rows(spark, [("A", "10", "a")]), dt.datetime(2026, 1, 1))
    assert two.next_version(spec.BRONZE) == 1
    # Both writers saw version 0 when they wrote their rows.
    pending = [s.write(spec.BRONZE, jobs._stamp(rows(spark, [(c, "20", c)]), dt.datetime(2026, 1, 2)), "Append", commit=False) for s, c in ((one, "B"), (two, "C"))]
    assert pending == [1, 1]
    assert [s.commit(spec.BRONZE, 1, "WRITE", "Append", dt.datetime(2026, 1, 2)) for s in (one, two)] == [1, 2]
    for store in (one, two, LayerStore(spark, root)):
        assert sorted(r.code for r in store.read_appended(spec.BRONZE).collect()) == ["A", "B", "C"]
        # Loads that share a stamp are counted apart.
        assert {r.version: r.rows_added for r in store.history(spec.BRONZE).collect()} == {0: 1, 1: 1, 2: 1}


def test_a_snapshot_never_replaces_one_that_it_did_not_read(spark, root):
    import pytest

    from larder.sources.lakehouse import ConflictError

    one, two = LayerStore(spark, root), LayerStore(spark, root)
    table = lambda x: spark.createDataFrame([(x,)], "x int")
    one.write("gold_t", table(1), "Overwrite")
    slow = two.write("gold_t", table(2), None, "MERGE", commit=False)
    one.write("gold_t", table(3), None, "MERGE")
    with pytest.raises(ConflictError):
        two.commit("gold_t", slow, "MERGE", None, None)
    assert [r.x for r in two.read_snapshot("gold_t").collect()] == [3]
    two.write("gold_t", table(4), None, "MERGE")
    assert [r.x for r in one.read_snapshot("gold_t").collect()] == [4]


def test_batches_merge_every_load_after_a_stream_wrote_silver(spark, root):
    store = LayerStore(spark, root)
    jobs.bronze_first_load(store, rows(spark, [("A", "10", "a")]), dt.datetime(2026, 1, 1))
    jobs.offer_to_silver(store, rows(spark, [("B", "20", "b")]))  # as a stream's batch does
    jobs.silver_merge_new_loads(store)
    assert sorted(r.code for r in store.read_snapshot(spec.SILVER).collect()) == ["A", "B"]
    assert jobs._fresh_loads(store) == []
