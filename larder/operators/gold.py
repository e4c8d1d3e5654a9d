"""Gold aggregates over the silver table: brand profiles, grade mixes, item frequencies.

List-valued columns (brands, countries, labels, ingredients) are exploded into their
distinct, trimmed, non-empty items, so one product counts once per item. Every
aggregate is a hash aggregate with map-side partial aggregation, so a very popular
brand or country is combined per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import spec
from larder.functions import distinct_items, grade_score


def _means(nutrients: Sequence[str]) -> list:
    return [F.avg(n).alias(spec.NUTRIENT_MEAN_NAMES.get(n, f"avg_{n}")) for n in nutrients]


def brand_nutrition_profile(
    silver: DataFrame,
    min_products: int = 5,
    by_country: bool = True,
    nutrients: Sequence[str] = tuple(spec.NUTRIENTS),
) -> DataFrame:
    """Per brand (and country) item: products, nutrient means and mean grade score (a=1 .. e=5).

    Rows without a brand item (or country item, when split by country) are skipped, as
    are groups below ``min_products`` rows.
    """
    rows = silver.select(
        F.explode(distinct_items("brands")).alias("brand"),
        *([F.col("countries_en")] if by_country else []),
        *[F.col(n) for n in nutrients],
        grade_score(spec.GRADE).alias("_score"),
    )
    keys = ["brand"]
    if by_country:
        rows = rows.select("*", F.explode(distinct_items("countries_en")).alias("country")).drop("countries_en")
        keys.append("country")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        *_means(nutrients),
        F.avg("_score").alias("avg_grade_score"),
    )
    return agg.filter(F.col("products") >= min_products)


def grade_by_country(silver: DataFrame) -> DataFrame:
    """Products per (country item, non-NULL grade)."""
    rows = silver.filter(F.col(spec.GRADE).isNotNull()).select(
        F.explode(distinct_items("countries_en")).alias("country"), F.col(spec.GRADE)
    )
    return rows.groupBy("country", spec.GRADE).agg(F.count(F.lit(1)).cast("long").alias("products"))


def item_frequency(df: DataFrame, col: str, name: str, sep: str | None = ",", count_name: str = "products") -> DataFrame:
    """Rows holding each distinct item of a list column (delimited text, or array with sep=None)."""
    items = df.select(F.explode(distinct_items(col, sep)).alias(name))
    return items.groupBy(name).agg(F.count(F.lit(1)).cast("long").alias(count_name))


def top_items_by_group(
    df: DataFrame,
    group_col: str,
    items_col: str,
    item_name: str,
    k: int = 10,
    sep: str | None = None,
) -> DataFrame:
    """For each non-NULL group, the k items found in the most rows (ties by item, code point order).

    The rank filter lets Spark insert a per-task group limit before the shuffle, so each
    map task forwards at most k items per group.
    """
    counts = (
        df.filter(F.col(group_col).isNotNull())
        .select(F.col(group_col), F.explode(distinct_items(items_col, sep)).alias(item_name))
        .groupBy(group_col, item_name)
        .agg(F.count(F.lit(1)).cast("long").alias("products"))
    )
    w = Window.partitionBy(group_col).orderBy(F.desc("products"), F.asc(item_name))
    ranked = counts.select(group_col, F.row_number().over(w).alias("rank"), item_name, "products")
    return ranked.filter(F.col("rank") <= k)


def top_ingredients_by_grade(silver: DataFrame, k: int = 10) -> DataFrame:
    """For each grade, the k ingredients found in the most products."""
    return top_items_by_group(silver, spec.GRADE, spec.TAGS, "ingredient", k, sep=None)


def nutrient_means_by_grade(silver: DataFrame, nutrients: Sequence[str] = tuple(spec.NUTRIENTS)) -> DataFrame:
    """Per grade (NULL its own group): products and the mean of each nutrient."""
    return silver.groupBy(spec.GRADE).agg(F.count(F.lit(1)).cast("long").alias("products"), *_means(nutrients))


def rank_brands_by_country(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k best brands of each country from a brand-and-country profile.

    Best means the lowest mean grade score (NULL scores last), then more products, then
    brand name. The rank filter lets Spark keep only k rows per country in each task
    before the shuffle.
    """
    w = Window.partitionBy("country").orderBy(F.asc_nulls_last("avg_grade_score"), F.desc("products"), F.asc("brand"))
    ranked = profile.select("country", F.row_number().over(w).alias("rank"), "brand", "products", "avg_grade_score")
    return ranked.filter(F.col("rank") <= k)


def item_spellings(df: DataFrame, col: str, name: str) -> DataFrame:
    """(spelling, ``name``, products): each list item with the most used spelling of the same text.

    Items that are equal in lower case are the same; ties go to the least by code point.
    Only counted spellings are compared, so a frequent item is no larger group than a rare one.
    """
    counts = item_frequency(df, col, "spelling").withColumn("_same", F.lower("spelling"))
    best = F.min(F.struct((-F.col("products")).alias("rank"), "spelling"))["spelling"]
    main = counts.groupBy("_same").agg(best.alias(name))
    return counts.join(main, "_same").select("spelling", name, "products")


def item_pairs(df: DataFrame, col: str, name: str, least_rows: int = 5) -> DataFrame:
    """Pairs of items of an array column that at least ``least_rows`` rows hold together, with their lift.

    Lift is how much more often a pair occurs than if its items were independent. Pairs
    are formed inside a row, so their number follows the length of the rows' lists.
    """
    a, b = f"{name}_a", f"{name}_b"
    items = df.select(F.array_sort(distinct_items(col, None)).alias("items")).filter(F.size("items") > 0)
    total = items.count()
    later = lambda x, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda y: F.struct(x.alias(a), y.alias(b)))
    pairs = items.select(F.explode(F.flatten(F.transform("items", later))).alias("pair")).select("pair.*")
    common = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("products")).filter(F.col("products") >= least_rows)
    single = items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = common.join(single.select(F.col("item").alias(a), F.col("n").alias("_a")), a).join(single.select(F.col("item").alias(b), F.col("n").alias("_b")), b)
    return found.select(a, b, "products", (F.col("products") * F.lit(float(total)) / (F.col("_a") * F.col("_b"))).alias("lift"))
