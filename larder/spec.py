"""The product-catalogue preset: column lists, bounds, grades and the silver schema.

Everything table-specific lives here so the operators stay table-agnostic.
"""

from pyspark.sql import types as T

# Nutrient columns, per 100 g, in the order the bronze and silver layers keep them.
NUTRIENTS = [
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
]

# The 17 dump columns the bronze layer keeps, in bronze order.
KEPT_COLUMNS = [
    "code",
    "last_modified_t",
    "product_name",
    "brands",
    "categories_en",
    "labels_en",
    "countries_en",
    "nutriscore_grade",
    "ingredients_tags",
    "food_groups_en",
] + NUTRIENTS

# All 25 columns of a full catalogue dump, in dump order.
DUMP_COLUMNS = [
    "code",
    "creator",
    "created_t",
    "last_modified_t",
    "product_name",
    "generic_name",
    "quantity",
    "brands",
    "categories_en",
    "labels_en",
    "countries_en",
    "stores",
    "nutriscore_grade",
    "nova_group",
    "ingredients_tags",
    "food_groups_en",
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
]

KEY = "code"
NAME = "product_name"
TIME = "last_modified_t"
GRADE = "nutriscore_grade"
TAGS = "ingredients_tags"
INGEST_TIME = "ingest_at_t"

# Texts that mean "no value", compared after lower-casing and trimming spaces.
SENTINELS = ["unknown", "n/a", "na", ""]

# Valid nutrition grades, best first.
GRADES = ["a", "b", "c", "d", "e"]

# Grade scores used by the brand profile: a=1 (best) to e=5 (worst).
GRADE_SCORES = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5}

# A language prefix on an ingredient tag, such as "en:".
TAG_PREFIX = "[a-z]{2}:"

# Plausible nutrient bounds per 100 g, inclusive.
NUTRIENT_BOUNDS = {n: (0.0, 100.0) for n in NUTRIENTS}
NUTRIENT_BOUNDS["energy_kcal_100g"] = (0.0, 900.0)

# Short names for nutrient means in the gold tables.
NUTRIENT_MEAN_NAMES = {
    "energy_kcal_100g": "avg_energy_kcal",
    "fat_100g": "avg_fat",
    "saturated_fat_100g": "avg_saturated_fat",
    "carbohydrates_100g": "avg_carbohydrates",
    "sugars_100g": "avg_sugars",
    "proteins_100g": "avg_proteins",
    "salt_100g": "avg_salt",
}

# The six categorical columns the profile counts distinct values of.
CATEGORICAL_COLUMNS = [
    "categories_en",
    "labels_en",
    "countries_en",
    "nutriscore_grade",
    "ingredients_tags",
    "food_groups_en",
]

# Percentiles the profile reports for each nutrient.
PROFILE_PERCENTILES = [0.25, 0.5, 0.75, 0.95, 0.99]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), False),
        T.StructField("last_modified_t", T.LongType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("brands", T.StringType(), True),
        T.StructField("labels_en", T.StringType(), True),
        T.StructField("countries_en", T.StringType(), True),
        T.StructField("food_groups_en", T.StringType(), True),
        T.StructField("categories_en", T.StringType(), True),
        T.StructField("nutriscore_grade", T.StringType(), True),
        T.StructField("ingredients_tags", T.ArrayType(T.StringType()), True),
    ]
    + [T.StructField(n, T.DoubleType(), True) for n in NUTRIENTS]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in KEPT_COLUMNS]
    + [T.StructField(INGEST_TIME, T.TimestampType(), False)]
)

DUMP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in DUMP_COLUMNS])

COMMIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("write_mode", T.StringType(), True),
        T.StructField("load_stamp", T.TimestampType(), True),
    ]
)

BRONZE = "bronze_products"
SILVER = "silver_products"
