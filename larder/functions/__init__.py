"""Column expressions shared by the operators; all built from Spark built-ins."""

from larder.functions.numbers import (
    days_since_epoch,
    epoch_to_text,
    epoch_year,
    lenient_double,
    lenient_long,
    rounded_ratio,
)
from larder.functions.ordering import nulls_last_key, tags_as_text
from larder.functions.text import (
    clean_tags,
    distinct_items,
    enum_value,
    grade_score,
    is_sentinel,
    keyed_sample_hit,
    nullify,
)

__all__ = [
    "clean_tags",
    "days_since_epoch",
    "distinct_items",
    "enum_value",
    "epoch_to_text",
    "epoch_year",
    "grade_score",
    "is_sentinel",
    "keyed_sample_hit",
    "lenient_double",
    "lenient_long",
    "nullify",
    "nulls_last_key",
    "rounded_ratio",
    "tags_as_text",
]
