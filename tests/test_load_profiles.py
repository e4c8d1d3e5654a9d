"""What is kept per load: nutrient profiles and row fingerprints.

The product rows built here are made up for the tests.
"""

import bisect
import datetime as dt
import math

import pytest

from larder import spec
from larder.plans import jobs, queries
from larder.sources.lakehouse import LayerStore


def rank_ok(value, values, p):
    """Whether a value's rank is within 1 % of the share ``p``, NaN being the largest."""
    if not values:
        return value is None
    keys = sorted((math.isnan(v), 0.0 if math.isnan(v) else v) for v in values)
    key = (math.isnan(value), 0.0 if math.isnan(value) else value)
    low, high = bisect.bisect_left(keys, key) + 1, bisect.bisect_right(keys, key)
    slack = 0.01 * len(keys)
    return low <= high and low <= math.ceil(p * len(keys)) + slack and high >= math.floor(p * len(keys)) - slack


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_drift_equals_ranks_of_all_values(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    found = {(r.load_stamp, r.nutrient): r for r in queries.nutrient_drift_by_load(spark, folder).collect()}
    rows = jobs.cast_lenient(queries.committed_bronze(spark, folder), doubles=spec.NUTRIENTS, longs=()).select(spec.INGEST_TIME, *spec.NUTRIENTS).collect()
    stamps = sorted({r.load_stamp for r in queries.table(spark, folder, "commit_log").collect() if r.table_name == spec.BRONZE and r.load_stamp})
    assert set(found) == {(s, n) for s in stamps for n in spec.NUTRIENTS}
    for nutrient in spec.NUTRIENTS:
        so_far = []
        for stamp in stamps:
            own = [r[nutrient] for r in rows if r[0] == stamp and r[nutrient] is not None]
            so_far += own
            r = found[stamp, nutrient]
            assert (r.n, r.n_so_far) == (len(own), len(so_far))
            assert rank_ok(r.median, own, 0.5) and rank_ok(r.p95, own, 0.95)
            assert rank_ok(r.median_so_far, so_far, 0.5) and rank_ok(r.p95_so_far, so_far, 0.95)


def test_a_new_load_is_profiled_alone(spark, root, monkeypatch):
    store, day = LayerStore(spark, root), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    columns = {c: None for c in spec.KEPT_COLUMNS}
    table = lambda *values: spark.createDataFrame([tuple((columns | {"code": str(v), spec.TIME: str(v), spec.NUTRIENTS[0]: str(v)}).values()) for v in values], ", ".join(f"{c} string" for c in columns))
    jobs.bronze_load(store, table(1, 2, 3), day)
    jobs.nutrient_drift(store)
    jobs.bronze_load(store, table(4, 5), day + dt.timedelta(days=1))
    read, plain = [], LayerStore.read_appended

    def watched(self, name, *args, versions=None, **more):
        if name == spec.BRONZE:
            read.append(versions)
        return plain(self, name, *args, versions=versions, **more)

    monkeypatch.setattr(LayerStore, "read_appended", watched)
    rows = jobs.nutrient_drift(store).filter(f"nutrient = '{spec.NUTRIENTS[0]}'").orderBy("load_stamp").collect()
    assert read == [{1}]
    assert [(r.n, r.median, r.n_so_far, r.median_so_far) for r in rows] == [(3, 2.0, 3, 2.0), (2, 4.0, 5, 3.0)]
    # So are the fingerprints that a backfill compares.
    assert jobs.bronze_backfill(store, table(2, 3, 9), day) == 2
    read.clear()
    assert jobs.bronze_backfill(store, table(2, 3, 9), day) is None
    assert read == [{2}]
