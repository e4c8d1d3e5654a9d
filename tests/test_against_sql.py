"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from larder.plans import queries, reference_sql

BATCH = [n for n in reference_sql.BY_QUERY if hasattr(queries, n)]
FAST = {"stream_dump_to_silver", "stream_grade_country_counts"}


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if math.isinf(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return "[" + "|".join("" if x is None else str(x) for x in v) + "]"
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["product_dump", "bronze_products", "silver_products", "commit_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(queries, name)(spark, folder)
    rel = con.execute(reference_sql.BY_QUERY[name])
    assert df.columns == [d[0] for d in rel.description]
    assert canon(df.collect()) == canon(rel.fetchall())
