"""Quality rules for documents: fixed limits, then robust outliers per language and source.

Each text's counts become a short vector. For every language and source the minimum
covariance determinant estimate of its centre and spread is found by concentration steps:
from medians and quartiles, again and again the closest three quarters of the documents
give the next mean and covariance. The same is done for each language as a whole, and the
fewer documents a source has, the more its estimate is drawn to that of its language.
Documents far away by Mahalanobis distance are rejected.
All steps are Spark aggregates; only a few numbers per document are kept between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import free_name
from larder.llm.text_stats import document_statistics
from larder.llm.stored import stored

#: Standard deviation that each part of the vector is taken to have at least, as most texts agree in some of them.
LEAST_SPREAD = {"_length": 0.05, "_symbols": 0.05, "_upper": 0.05, "_repeats": 0.15}
PARTS = list(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(len(PARTS)) for j in range(i + 1)]
MOMENTS = [*(f"_m{i}" for i in range(len(PARTS))), *(f"_c{i}{j}" for i, j in PAIRS)]


def _vector() -> dict[str, Column]:
    """Word length on a log scale and square roots of shares, damped for short texts."""
    n = F.col("n_words")
    return {
        "_length": F.log((F.col("word_chars") + 5) / (n + 1)),
        "_symbols": F.sqrt(F.col("n_symbols") / (n + 10)),
        "_upper": F.sqrt(F.col("n_upper") / (n + 10)),
        "_repeats": F.sqrt(F.col("n_repeat_words") / (n + 10)),
    }


def _triangle(covariance: dict[tuple[int, int], Column]) -> dict[tuple[int, int], Column]:
    """The lower triangle whose square is the covariance (Cholesky)."""
    low: dict[tuple[int, int], Column] = {}
    for i in range(len(PARTS)):
        for j in range(i + 1):
            rest = covariance[i, j]
            for k in range(j):
                rest = rest - low[i, k] * low[j, k]
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[PARTS[i]] ** 2))) if i == j else rest / low[j, j]
    return low


def _fitted(found: DataFrame) -> DataFrame:
    """Adds the triangle of each group's covariance."""
    low = _triangle({(i, j): F.col(f"_c{i}{j}") for i, j in PAIRS})
    return found.withColumns({f"_l{i}{j}": c for (i, j), c in low.items()})


def _distance() -> Column:
    """Squared Mahalanobis distance from a row's group, by forward substitution."""
    solved: list[Column] = []
    for i, part in enumerate(PARTS):
        rest = F.col(part) - F.col(f"_m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"_l{i}{j}") * z
        solved.append(rest / F.col(f"_l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def judge_quality(docs: DataFrame, cutoff: float = 50.0, kept_share: float = 0.75, steps: int = 3, language_weight: float = 100.0) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated 8-word windows.
    ``kept``: neither that nor a squared distance over ``cutoff``. A source's estimate is
    averaged with that of its language, which counts as much as ``language_weight``
    documents of the source. A NULL text has no words and fails; NULL languages and sources are groups of their own. ``content`` is a hash
    of the row's text, language and source, equal for rows that are judged alike.
    """
    rows = document_statistics(docs.withColumn("content", F.xxhash64("text", "lang", "source")), "content", "lang", "source")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumns(_vector())
    rows = stored(rows.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}).drop("lang", "source"))
    own = F.concat(F.lit("="), "_source")
    keys = ["_lang", "_group"]
    points = rows.select("_lang", F.explode(F.array(F.lit(""), own)).alias("_group"), *PARTS)

    quartiles = points.groupBy(keys).agg(F.count(F.lit(1)).alias("_count"), *(F.percentile_approx(p, [0.25, 0.5, 0.75], 1000).alias(p) for p in PARTS))
    spread = {(i, j): (F.pow((F.col(PARTS[i])[2] - F.col(PARTS[i])[0]) / 1.349, F.lit(2)) + LEAST_SPREAD[PARTS[i]] ** 2) if i == j else F.lit(0.0) for i, j in PAIRS}
    found = quartiles.select(*keys, "_count", *(F.col(p)[1].alias(f"_m{i}") for i, p in enumerate(PARTS)), *(c.alias(f"_c{i}{j}") for (i, j), c in spread.items()))
    for _ in range(steps):
        found = stored(_fitted(found))
        near = points.join(found, keys).select(*keys, "_count", *PARTS, _distance().alias("_d"))
        edge = near.groupBy(keys).agg(F.percentile_approx("_d", kept_share, 1000).alias("_edge"))
        closest = near.join(edge, keys).filter("_d <= _edge")
        products = (F.avg(F.col(PARTS[i]) * F.col(PARTS[j])).alias(f"_c{i}{j}") for i, j in PAIRS)
        moments = closest.groupBy(*keys, "_count").agg(*(F.avg(p).alias(f"_m{i}") for i, p in enumerate(PARTS)), *products)
        found = moments.withColumns({f"_c{i}{j}": F.col(f"_c{i}{j}") - F.col(f"_m{i}") * F.col(f"_m{j}") + (LEAST_SPREAD[PARTS[i]] ** 2 if i == j else 0.0) for i, j in PAIRS})
    found = stored(found)
    whole = found.filter("_group = ''").select("_lang", F.struct(*MOMENTS).alias("_whole"))
    share = F.col("_count") / (F.col("_count") + language_weight)
    blended = found.filter("_group != ''").join(whole, "_lang").select(*keys, *((share * F.col(c) + (1 - share) * F.col(f"_whole.{c}")).alias(c) for c in MOMENTS))
    judged = rows.withColumn("_group", own).join(stored(_fitted(blended)), keys).withColumn("distance", _distance())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance", "content",
    )


def keep_good(docs: DataFrame, **settings) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    key = free_name(docs, "_content")
    content = docs.withColumn(key, F.xxhash64("text", "lang", "source"))
    out = judge_quality(docs, **settings).filter("not kept").select(F.col("content").alias("_content"), F.col("doc_id").alias("_id")).distinct()
    same = (content[key] == out["_content"]) & content["doc_id"].eqNullSafe(out["_id"])
    return content.join(out, same, "left_anti").drop(key)
