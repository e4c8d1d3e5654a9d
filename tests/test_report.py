"""The exploration report: the same figures as the single operators, from two reads of the dump."""

import re

from larder import spec
from larder.plans import queries


def test_report_equals_the_single_queries(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = queries.profile_catalogue(spark, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[(\w+)", plan)
    # The other read wrote the frequencies, whose first column is called kind.
    assert len([s for s in scans if s != "kind"]) == 1 and len(scans) > 1
    found = {}
    for r in report.collect():
        found.setdefault(r.section, {})[r["item"], r.metric] = r.value
    single = lambda df: {(None, c): None if v is None else str(v) for c, v in df.first().asDict().items()}
    dump = queries.dump(spark, folder)
    assert found["summary"] == single(queries.table_summary(spark, folder))
    assert found["duplicates"] == single(queries.duplicate_stats(spark, folder))
    assert found["distinct_count"] == single(queries.distinct_counts(spark, folder))
    assert found["time_range"] == single(queries.modification_time_range(spark, folder))
    assert found["rows_by_year"] == {(None if r.year is None else str(r.year), "count"): str(r["count"]) for r in queries.counts_by_year(spark, folder).collect()}
    for name, rows in (("top_brands", queries.top_brands(spark, folder)), ("top_categories", queries.top_categories(spark, folder))):
        assert found[name] == {(r[1], m): str(r[m]) for r in rows.collect() for m in ("rank", "count")}
    assert {c for c, _ in found["sampled_null_rate"]} == set(dump.columns) and len(found["nutrient_quantile"]) == len(spec.NUTRIENTS) * len(spec.PROFILE_PERCENTILES)
