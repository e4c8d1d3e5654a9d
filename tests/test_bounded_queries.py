"""Queries without one exact answer, checked against their stated bounds or brute force."""

import csv
import io
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from larder import spec
from larder.plans import queries, reference_sql
from larder.plans.jobs import LOAD_INSTANT_CONF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["product_dump", "bronze_products", "silver_products", "commit_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_sample_rows_size_and_subset(spark, folder):
    dump = queries.dump(spark, folder)
    n = dump.count()
    sample = queries.sample_rows(spark, folder)
    rows = Counter(tuple(r) for r in sample.collect())
    assert abs(sum(rows.values()) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    full = Counter(tuple(r) for r in dump.collect())
    assert all(full[r] >= c for r, c in rows.items())


def test_sampled_null_rates_are_close_to_exact(spark, folder):
    exact = {r.col_name: r.null_rate for r in queries.column_null_rates(spark, folder).collect()}
    sampled = queries.column_null_rates_sampled(spark, folder).collect()
    m = queries.sample_rows(spark, folder).count()
    assert {r.col_name for r in sampled} == set(exact)
    for r in sampled:
        if m == 0:
            assert r.null_rate is None
        else:
            assert abs(r.null_rate - exact[r.col_name]) <= 0.01 + 2 / math.sqrt(m) + 1e-9


def _nutrient_values(spark, folder):
    df = queries._nutrient_input(spark, folder)
    return {c: sorted((r[0] for r in df.select(c).filter(F.col(c).isNotNull()).collect()), key=lambda v: (math.isnan(v), v)) for c in spec.NUTRIENTS}


def test_approx_quantiles_respect_the_rank_error(spark, folder):
    values = _nutrient_values(spark, folder)
    for r in queries.nutrient_quantiles_approx(spark, folder).collect():
        vals = values[r.nutrient]
        n = len(vals)
        if n == 0:
            assert r.value is None
            continue
        lo, hi = math.floor(r.p * n) - 0.01 * n, math.ceil(r.p * n) + 0.01 * n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value or (math.isnan(v) and math.isnan(r.value))]
        assert ranks and any(lo <= k <= hi for k in ranks), (r.nutrient, r.p, r.value)


def test_approx_distinct_counts_within_five_percent(spark, folder):
    exact = queries.distinct_counts(spark, folder).collect()[0].asDict()
    approx = queries.approx_distinct_counts(spark, folder).collect()[0].asDict()
    for c, e in exact.items():
        assert abs(approx[c] - e) <= math.ceil(0.05 * e)


def test_stamped_bronze_loads_match_sql(spark, folder):
    spark.conf.set(LOAD_INSTANT_CONF, "2026-08-01T00:00:00+00:00")
    try:
        con = duck(folder)
        stamp = "TIMESTAMPTZ '2026-08-01 00:00:00+00'"
        kept = ", ".join(spec.KEPT_COLUMNS)
        first = con.execute(f"SELECT {kept}, {stamp} AS ingest_at_t FROM product_dump").fetchall()
        got = queries.bronze_first_load(spark, folder).collect()
        assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, (tuple(r[:-1]) + (r[-1].replace(tzinfo=None),) for r in first)))
        mark_sql = f"{reference_sql.COMMITTED_BRONZE.replace('committed AS', 'WITH committed AS', 1)} SELECT {reference_sql.MARK}"
        mark = con.execute(mark_sql).fetchall()[0][0]
        t = reference_sql._lng("last_modified_t")
        cond = "TRUE" if mark is None else f"{t} > {mark}"
        inc = con.execute(f"SELECT {kept} FROM product_dump WHERE {cond}").fetchall()
        got_inc = queries.bronze_incremental_load(spark, folder).collect()
        assert {r.ingest_at_t.isoformat() for r in got_inc} <= {"2026-08-01T00:00:00"}
        assert sorted(map(str, (tuple(r)[:-1] for r in got_inc))) == sorted(map(str, inc))
    finally:
        spark.conf.unset(LOAD_INSTANT_CONF)


def _parsed_exports(spark, folder):
    rows = []
    for f in spark.read.parquet(f"{folder}/export_files.parquet").collect():
        recs = [r for r in csv.reader(io.StringIO(f.body, newline=""), delimiter="\t")]
        header = recs[0]
        for rec in recs[1:]:
            if not rec:
                continue
            d = dict(zip(header, rec + [""] * (len(header) - len(rec))))
            rows.append(tuple((d.get(c) or None) for c in spec.KEPT_COLUMNS))
    return rows


def test_run_from_export_files_matches_sql_over_parsed_records(spark, folder):
    con = duck(folder)
    parsed = _parsed_exports(spark, folder)
    con.execute("CREATE TABLE parsed (" + ", ".join(f"{c} VARCHAR" for c in spec.KEPT_COLUMNS) + ")")
    if parsed:
        con.executemany("INSERT INTO parsed VALUES (" + ", ".join("?" for _ in spec.KEPT_COLUMNS) + ")", parsed)
    con.execute("CREATE OR REPLACE VIEW product_dump AS SELECT * FROM parsed")
    expected = con.execute(reference_sql.SILVER_REFRESH_RUN).fetchall()
    got = queries.run_from_export_files(spark, folder).collect()

    def canon(rows):
        return sorted(str(tuple((list(x) if isinstance(x, (list, tuple)) else (round(x, 9) if isinstance(x, float) else x)) for x in r)) for r in rows)

    assert canon(got) == canon(expected)
