"""Bronze to silver: the eight cleaning steps, the silver source, rejects and the funnel.

The order of the steps matters: sentinels become NULL before casting, invalid rows are
dropped before de-duplication, so an invalid newest revision leaves the previous valid
one in place. Steps 1 to 7 are projections and filters that fuse into one codegen
stage; only step 8 (newest per code) shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import spec
from larder.operators.clean import (
    cast_lenient,
    conform_schema,
    drop_empty_rows,
    filter_ranges,
    in_bounds,
    normalize_enum,
    not_all_null,
    nullify_sentinels,
    parse_tags,
    require_non_empty,
    select_columns,
)
from larder.operators.dedup import latest_per_key
from larder.functions import lenient_double, lenient_long, nullify

# Columns that break ties between revisions of one code at the same time, in silver order.
TIE_COLUMNS = [c for c in spec.SILVER_COLUMNS if c not in (spec.KEY, spec.TIME)]


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, as values that later filters read.

    Spark would otherwise move the filters before the projection, and parse each text again
    for every condition on it. It moves none before a generator that makes their columns.
    """
    return df.select(F.inline(F.array(F.struct(*(F.col(f"`{c}`") for c in df.columns)))))


def required_rows(df: DataFrame) -> DataFrame:
    """Steps 1 to 3: sentinels to NULL, lenient casts, keep the 17 columns, require code and name."""
    # No placeholder text parses as a number, so the sentinel rule only needs to touch
    # the columns that stay text; the cast columns get NULL from the lenient cast alone.
    cast_cols = set(spec.NUTRIENTS) | {spec.TIME}
    step = nullify_sentinels(df, cols=[c for c in df.columns if c not in cast_cols and isinstance(df.schema[c].dataType, T.StringType)])
    step = cast_lenient(step, infinity=False)
    step = select_columns(step, spec.KEPT_COLUMNS, strict=False)
    return require_non_empty(computed_once(step))


def valid_rows(df: DataFrame) -> DataFrame:
    """Steps 1 to 7: required, non-empty, in range, normalised grade and parsed tags."""
    step = required_rows(df)
    step = drop_empty_rows(step)
    step = filter_ranges(step)
    step = normalize_enum(step, spec.GRADE, spec.GRADES)
    step = parse_tags(step, spec.TAGS)
    return step.select(*spec.SILVER_COLUMNS)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Steps 1 to 8: each code's newest valid revisions, ties kept, in silver column order."""
    return latest_per_key(valid_rows(bronze), [spec.KEY], spec.TIME, ties="keep")


def silver_rows(bronze: DataFrame) -> DataFrame:
    """One row per code: the newest valid revision, ties broken by the other silver columns
    ascending with NULLs last (tag arrays as comma-joined text), conformed to the silver schema.
    """
    return newest_silver_rows(valid_rows(bronze))


def newest_silver_rows(valid: DataFrame) -> DataFrame:
    """The same from rows that ``valid_rows`` gave."""
    return conform_schema(latest_per_key(valid, [spec.KEY], spec.TIME, ties="first", tie_columns=TIE_COLUMNS), spec.SILVER_SCHEMA)


def _clean_view(df: DataFrame) -> dict[str, Column]:
    """Cleaned values of the 17 kept columns as expressions over the original row."""
    out: dict[str, Column] = {}
    for c in spec.KEPT_COLUMNS:
        if c in spec.NUTRIENTS:
            out[c] = lenient_double(c, infinity=False)
        elif c == spec.TIME:
            out[c] = lenient_long(c)
        else:
            out[c] = nullify(c)
    return out


REASONS = ["missing_code_or_name", "empty_row", "out_of_range", "no_time"]


def rejection_reason(df: DataFrame) -> Column:
    """The first cleaning rule a raw row fails, or NULL when it passes steps 1 to 5 and has a time."""
    view = _clean_view(df)
    missing = view[spec.KEY].isNull() | view[spec.NAME].isNull()
    others = [c for c in spec.KEPT_COLUMNS if c not in (spec.KEY, spec.NAME)]
    empty = ~_any_not_null([view[c] for c in others])
    bounds_ok = F.lit(True)
    for c, (lo, hi) in spec.NUTRIENT_BOUNDS.items():
        bounds_ok = bounds_ok & F.coalesce(view[c].between(lo, hi), F.lit(True))
    return (
        F.when(missing, REASONS[0])
        .when(empty, REASONS[1])
        .when(~bounds_ok, REASONS[2])
        .when(view[spec.TIME].isNull(), REASONS[3])
    )


def _any_not_null(cols: list[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNotNull()
    return cond


def cleaning_rejects(bronze: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops before de-duplication, unchanged, with the first failed rule."""
    return bronze.select("*", rejection_reason(bronze).alias("reason")).filter(F.col("reason").isNotNull())


def cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """(step, name, rows_out) after each cleaning stage, from all input rows to one per code.

    Steps 0 to 4 come from one aggregate over the rejection reasons. Steps 5 and 6 need
    no de-duplicated rows at all: counting timed valid rows per (code, time) with a
    partial aggregate, then taking per code the count at its greatest time, gives both
    the rows that keep ties (their sum) and the codes (their number).
    """
    reason = rejection_reason(bronze)
    total = F.count(F.lit(1))
    remaining = [total]
    for r in REASONS:
        remaining.append(remaining[-1] - F.count_if(reason == r))
    names = ["input", "required", "non_empty", "in_range", "timed"]
    early = bronze.agg(
        F.array(*[F.struct(F.lit(i).alias("step"), F.lit(nm).alias("name"), v.alias("rows_out")) for i, (nm, v) in enumerate(zip(names, remaining))]).alias("s")
    ).select(F.explode("s").alias("s")).select("s.*")
    timed = bronze.filter(reason.isNull()).select(nullify(spec.KEY).alias("code"), lenient_long(spec.TIME).alias("t"))
    per_time = timed.groupBy("code", "t").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_time.groupBy("code").agg(F.max_by("n", "t").alias("n_newest"))
    late = per_code.agg(
        F.array(
            F.struct(F.lit(5).alias("step"), F.lit("latest").alias("name"), F.coalesce(F.sum("n_newest"), F.lit(0)).alias("rows_out")),
            F.struct(F.lit(6).alias("step"), F.lit("one_per_code").alias("name"), F.count(F.lit(1)).alias("rows_out")),
        ).alias("s")
    ).select(F.explode("s").alias("s")).select("s.*")
    out = early.unionByName(late)
    return out.select(F.col("step").cast("int"), "name", F.col("rows_out").cast("long"))


__all__ = [
    "TIE_COLUMNS",
    "clean_products",
    "cleaning_funnel",
    "cleaning_rejects",
    "in_bounds",
    "newest_silver_rows",
    "not_all_null",
    "rejection_reason",
    "required_rows",
    "silver_rows",
    "valid_rows",
]
