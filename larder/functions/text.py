"""String and list expressions: sentinels, enums, tag lists, keyed sampling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder import spec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: str | Column, sentinels: Iterable[str] = spec.SENTINELS) -> Column:
    """True when the value, lower-cased and stripped of outer U+0020 spaces, is a sentinel.

    ``trim`` removes spaces only, so a tab or a non-breaking space keeps a value alive.
    """
    return F.trim(F.lower(_col(c))).isin(list(sentinels))


def nullify(c: str | Column, sentinels: Iterable[str] = spec.SENTINELS) -> Column:
    """The value itself, or NULL when it is a placeholder meaning 'no value'."""
    col = _col(c)
    return F.when(~is_sentinel(col, sentinels), col)


def enum_value(c: str | Column, allowed: Iterable[str]) -> Column:
    """The lower-cased value when it is exactly one of ``allowed``, else NULL (no trimming)."""
    low = F.lower(_col(c))
    return F.when(low.isin(list(allowed)), low)


def grade_score(c: str | Column, scores: Mapping[str, int] = spec.GRADE_SCORES) -> Column:
    """Numeric score of a grade (a=1 ... e=5); NULL for anything else."""
    col = _col(c)
    expr = None
    for grade, score in scores.items():
        expr = F.when(col == grade, F.lit(score)) if expr is None else expr.when(col == grade, F.lit(score))
    return expr


def clean_tags(c: str | Column, prefix: str = spec.TAG_PREFIX) -> Column:
    """Split a comma-separated tag text into an array: each item loses its outer spaces,
    then one leading language prefix (lower-case ASCII letters and a colon).

    Order, repeats and empty items are kept; NULL stays NULL. The work is three
    whole-text replacements and one split, all code-generated built-ins (no per-item
    lambda): trim spaces after item starts, trim spaces before item ends (``\\z`` is the
    very end, so a trailing line break is not taken for one), then drop one prefix at
    each item start.
    """
    text = F.regexp_replace(_col(c), r"(^|,) +", "$1")
    text = F.regexp_replace(text, r" +(,|\z)", "$1")
    text = F.regexp_replace(text, f"(^|,){prefix}", "$1")
    return F.split(text, ",", -1)


def distinct_items(c: str | Column, sep: str | None = ",") -> Column:
    """Distinct, space-trimmed, non-empty items of a list, as an array.

    With ``sep`` the column is a delimited text, split with a pattern that swallows the
    spaces around each separator (code-generated, no per-item lambda); with ``sep=None``
    it is already an array and each item is trimmed. A NULL input gives NULL, and
    ``explode`` of NULL emits nothing.
    """
    col = _col(c)
    if sep is not None:
        items = F.split(F.trim(col), f" *\\Q{sep}\\E *", -1)
    else:
        items = F.array_compact(F.transform(col, lambda x: F.trim(x)))
    return F.array_distinct(F.array_remove(items, ""))


def keyed_sample_hit(key: str | Column, fraction: float, seed: int) -> Column:
    """True when ``key`` falls in a repeatable sample of the given fraction.

    The first eight hex digits of md5('<seed>:<key>') read as an unsigned 32-bit number
    must lie below fraction * 2^32. It depends only on the key, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return bucket < F.lit(float(fraction) * 4294967296.0)


def row_fingerprint(columns: Sequence[str | Column]) -> Column:
    """128 bits that are equal for rows with equal texts in all ``columns``, NULL equal to NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    # Each text follows its length, so that no two rows are written alike.
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*written).cast("binary")))
