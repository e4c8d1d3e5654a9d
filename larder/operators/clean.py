"""Row-level cleaning operators: projections, sentinels, casts, range and null filters.

Each operator is one narrow transformation (select or filter) so Catalyst fuses a
whole cleaning chain into a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import spec
from larder.functions import clean_tags, enum_value, lenient_double, lenient_long, nullify, rounded_ratio


def select_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    contains: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Project columns in list order.

    ``strict`` raises on a listed column the input lacks; otherwise it is skipped.
    ``contains`` picks every column whose name holds the substring instead of a list.
    """
    if names is None and contains is None:
        raise ValueError("give names or contains")
    if contains is not None:
        picked = [c for c in df.columns if contains in c]
    else:
        missing = [c for c in names if c not in df.columns]
        if missing and strict:
            raise ValueError(f"missing columns: {missing}")
        picked = [c for c in names if c in df.columns]
    return df.select(*[F.col(c) for c in picked])


def require_non_empty(df: DataFrame, cols: Sequence[str] = (spec.KEY, spec.NAME)) -> DataFrame:
    """Keep rows where every listed column is neither NULL nor the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.filter(cond)


def nullify_sentinels(
    df: DataFrame,
    sentinels: Iterable[str] = spec.SENTINELS,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Turn placeholder texts ('unknown', 'n/a', 'na', '') into NULL in string columns.

    Applies to every string column unless ``cols`` narrows it; other values keep their
    case and spaces. Idempotent.
    """
    targets = set(cols) if cols is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    sentinels = list(sentinels)
    return df.select(*[nullify(c, sentinels).alias(c) if c in targets else F.col(c) for c in df.columns])


def cast_lenient(
    df: DataFrame,
    doubles: Sequence[str] = tuple(spec.NUTRIENTS),
    longs: Sequence[str] = (spec.TIME,),
    infinity: bool = True,
) -> DataFrame:
    """Cast number texts without failing: malformed values become NULL.

    Doubles accept decimals with exponent, NaN and Infinity; longs take the integer part
    of '[+-]digits[.digits]'. One projection, whatever the number of columns.
    """
    casts: dict[str, Column] = {c: lenient_double(c, infinity) for c in doubles}
    casts.update({c: lenient_long(c) for c in longs})
    return df.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in df.columns])


def in_bounds(bounds: Mapping[str, tuple[float, float]] = spec.NUTRIENT_BOUNDS) -> Column:
    """True when each bounded column is NULL or within its inclusive bounds (NaN fails)."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        # Spark orders NaN above every number, so NaN fails the upper bound.
        cond = cond & F.coalesce(F.col(c).between(lo, hi), F.lit(True))
    return cond


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = spec.NUTRIENT_BOUNDS) -> DataFrame:
    """Keep rows whose bounded columns are all NULL or inside their bounds."""
    return df.filter(in_bounds(bounds))


def not_all_null(cols: Sequence[str]) -> Column:
    """True when at least one of ``cols`` holds a value (True when there are none)."""
    if not cols:
        return F.lit(True)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond


def drop_empty_rows(df: DataFrame, exclude: Sequence[str] = (spec.KEY, spec.NAME)) -> DataFrame:
    """Drop rows that are NULL in every column outside ``exclude``; adds no helper column."""
    checked = [c for c in df.columns if c not in set(exclude)]
    return df.filter(not_all_null(checked))


def row_null_ratio(
    df: DataFrame,
    exclude: Sequence[str] = (spec.KEY, spec.NAME),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's NULL count and NULL share (half up, two decimals) over non-excluded columns.

    ``keep`` limits the output to those columns plus the two new ones.
    """
    checked = [c for c in df.columns if c not in set(exclude)]
    nulls = sum((F.col(c).isNull().cast("int") for c in checked), F.lit(0)).cast("int")
    out = keep if keep is not None else df.columns
    return df.select(
        *[F.col(c) for c in out],
        nulls.alias("null_count"),
        rounded_ratio(nulls, F.lit(max(len(checked), 1)), 2).alias("null_share"),
    )


def normalize_enum(df: DataFrame, col: str = spec.GRADE, allowed: Iterable[str] = spec.GRADES) -> DataFrame:
    """Replace a column by its lower-cased value when allowed, else NULL; rows stay."""
    allowed = list(allowed)
    return df.select(*[enum_value(c, allowed).alias(c) if c == col else F.col(c) for c in df.columns])


def parse_tags(df: DataFrame, col: str = spec.TAGS, prefix: str = spec.TAG_PREFIX) -> DataFrame:
    """Split a comma-separated tag text into an array without language prefixes (order and repeats kept)."""
    return df.select(*[clean_tags(c, prefix).alias(c) if c == col else F.col(c) for c in df.columns])


def conform_schema(df: DataFrame, schema: T.StructType = spec.SILVER_SCHEMA) -> DataFrame:
    """Select, order and cast columns to ``schema``, dropping extras.

    A NULL in a non-nullable field raises at run time instead of being written. The
    check is a filter, so the columns keep their identity (and any partitioning on them).
    """
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    required = [f.name for f in schema.fields if not f.nullable]
    if not required:
        return out
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    message = F.lit(f"NULL in a required column of {', '.join(required)}")
    return out.filter(F.when(missing, F.raise_error(message)).otherwise(F.lit(True)))
