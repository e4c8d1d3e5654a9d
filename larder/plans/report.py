"""The exploration profile of a dump as one long report table.

The dump is read twice, whatever the number of sections. One aggregate gives every figure
that is a single number. One table of value frequencies, written to the session's shared
folder, gives duplicates, distinct counts, top values and rows per year. The report has
rows of (section, item, metric, value) with the value as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder import spec
from larder.functions import epoch_to_text, epoch_year, lenient_double, lenient_long, rounded_ratio
from larder.operators.clean import in_bounds, nullify_sentinels
from larder.sources.lakehouse import scratch_root

REPORT_COLUMNS = ["section", "item", "metric", "value"]

#: How finely the percentile sketches resolve ranks: to one part in this many.
ACCURACY = 10_000


def _line(section: str, item: Column | str | None, metric: str, value: Column) -> Column:
    item = item if isinstance(item, Column) else F.lit(item)
    return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), F.lit(metric).alias("metric"), value.cast("string").alias("value"))


def _lines(df: DataFrame, *lines: Column) -> DataFrame:
    return df.select(F.explode(F.array(*lines)).alias("x")).select("x.*")


def _single_figures(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Sizes, NULL rates of the sampled rows, nutrient percentiles and the time range, from one aggregate."""
    nulls = [F.count_if(F.col("_sampled") & F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(columns)]
    sketches = [F.percentile_approx(F.when(F.col("_named"), F.col(f"_{c}")), spec.PROFILE_PERCENTILES, ACCURACY).alias(f"_q{i}") for i, c in enumerate(spec.NUTRIENTS)]
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_sampled").alias("sampled"), F.min("_t").alias("lo"), F.max("_t").alias("hi"), *nulls, *sketches)
    return _lines(
        found,
        _line("summary", None, "row_count", F.col("rows")),
        _line("summary", None, "column_count", F.lit(len(columns))),
        *(_line("sampled_null_rate", c, "null_rate", rounded_ratio(F.col(f"_null{i}"), F.col("sampled"), 2)) for i, c in enumerate(columns)),
        *(_line("nutrient_quantile", f"{c}@{p}", "value", F.get(f"_q{i}", F.lit(j))) for i, c in enumerate(spec.NUTRIENTS) for j, p in enumerate(spec.PROFILE_PERCENTILES)),
        _line("time_range", None, "min_date", epoch_to_text("lo")),
        _line("time_range", None, "max_date", epoch_to_text("hi")),
    )


def _frequencies(rows: DataFrame) -> DataFrame:
    """(kind, v, n, valid): rows with each value of a column, and how many of them are named and in range."""
    values = {"code": F.col("_code"), "year": epoch_year("_t").cast("string"), "brands": F.col("brands")} | {c: F.col(c) for c in spec.CATEGORICAL_COLUMNS}
    valid = F.col("_named") & in_bounds({f"_{c}": b for c, b in spec.NUTRIENT_BOUNDS.items()})
    pairs = rows.select(valid.alias("valid"), F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("v")) for k, v in values.items()))).alias("x"))
    path = f"{scratch_root(rows.sparkSession)}/frequencies"
    pairs.groupBy("x.kind", "x.v").agg(F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("valid")).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _top(found: DataFrame, kind: str, section: str, k: int = 10) -> DataFrame:
    order = [F.desc("valid"), F.asc_nulls_last("v")]
    best = found.filter((F.col("kind") == kind) & (F.col("valid") > 0)).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return _lines(ranked, *(_line(section, F.col("v"), m, F.col(c)) for m, c in (("rank", "rank"), ("count", "valid"))))


def profile_report(dump: DataFrame, sample_fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Summary, sampled null rates, nutrient quantiles, duplicates, distinct counts,
    top categories and brands, time range and rows per year of a dump."""
    kept = dump.select("*", F.col(spec.KEY).alias("_code"), lenient_long(spec.TIME).alias("_t"), (F.rand(seed) < sample_fraction).alias("_sampled"))
    clean = nullify_sentinels(kept, cols=dump.columns)
    named = F.col(spec.KEY).isNotNull() & F.col(spec.NAME).isNotNull()
    rows = clean.withColumns({"_named": named} | {f"_{c}": lenient_double(c) for c in spec.NUTRIENTS})
    found = _frequencies(rows)
    codes = found.filter("kind = 'code'").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("codes"))
    surplus = F.col("rows") - F.col("codes")
    distinct = found.agg(*(F.count_if((F.col("kind") == c) & F.col("v").isNotNull()).alias(c) for c in spec.CATEGORICAL_COLUMNS))
    sections = [
        _single_figures(rows, dump.columns),
        _lines(
            codes,
            _line("duplicates", None, "total_rows", F.col("rows")),
            _line("duplicates", None, "distinct_codes", F.col("codes")),
            _line("duplicates", None, "surplus_rows", surplus),
            _line("duplicates", None, "surplus_share", F.try_divide(surplus.cast("double"), F.col("rows"))),
        ),
        _lines(distinct, *(_line("distinct_count", None, c, F.col(c)) for c in spec.CATEGORICAL_COLUMNS)),
        _top(found, "categories_en", "top_categories"),
        _top(found, "brands", "top_brands"),
        _lines(found.filter("kind = 'year'"), _line("rows_by_year", F.col("v"), "count", F.col("n"))),
    ]
    return reduce(DataFrame.unionByName, sections)
