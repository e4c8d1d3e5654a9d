"""Reference SQL (DuckDB dialect) stating what each deterministic catalogue query returns.

Each constant is a complete query over the catalogue tables registered as views under
their own names (``product_dump``, ``bronze_products``, ``silver_products``,
``commit_log``). They are written independently of the Spark code, as plain SQL with
window functions, and the test suite compares every query with its statement.
The helpers below only spell out the shared cleaning rules as SQL expressions.
"""

from __future__ import annotations

from larder import spec

DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL = r"(?i)([+-]?(inf|infinity)|nan)"


def _nz(c: str) -> str:
    """NULL for placeholder texts."""
    return f"CASE WHEN lower(trim({c}, ' ')) IN ('unknown', 'n/a', 'na', '') THEN NULL ELSE {c} END"


def _dbl(c: str) -> str:
    """Lenient double."""
    s = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL}') OR regexp_full_match({s}, '{SPECIAL}') THEN TRY_CAST({s} AS DOUBLE) END"


def _lng(c: str) -> str:
    """Lenient bigint: integer part of [+-]digits[.digits]."""
    return f"TRY_CAST(NULLIF(regexp_extract(trim({c}, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT)"


def _rate(a: str, n: str) -> str:
    """a / n rounded half up to two decimals."""
    return f"CASE WHEN {n} = 0 THEN NULL ELSE ((200 * ({a}) + ({n})) // (2 * ({n}))) / 100.0 END"


def _items(c: str) -> str:
    """Distinct, trimmed, non-empty items of a comma list."""
    return f"list_distinct(list_filter(list_transform(string_split({c}, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))"


def _arr_items(c: str) -> str:
    return f"list_distinct(list_filter(list_transform({c}, lambda x: trim(x, ' ')), lambda x: x <> ''))"


def _in_bounds(alias: str = "") -> str:
    parts = []
    for n, (lo, hi) in spec.NUTRIENT_BOUNDS.items():
        parts.append(f"({alias}{n} IS NULL OR ({alias}{n} >= {lo} AND {alias}{n} <= {hi} AND NOT isnan({alias}{n})))")
    return " AND ".join(parts)


DUMP_COLS = ", ".join(spec.DUMP_COLUMNS)
KEPT_COLS = ", ".join(spec.KEPT_COLUMNS)
SILVER_COLS = ", ".join(spec.SILVER_COLUMNS)
NUTRIENT_COLS = ", ".join(spec.NUTRIENTS)
NULLIFIED_DUMP = ", ".join(f"{_nz(c)} AS {c}" for c in spec.DUMP_COLUMNS)

COMMITTED_BRONZE = """committed AS (
    SELECT * FROM bronze_products
    WHERE ingest_at_t IN (SELECT load_stamp FROM commit_log WHERE table_name = 'bronze_products')
)"""


def _valid_rows(source: str) -> str:
    """Cleaning steps 1 to 7 over a relation with the 17 kept string columns."""
    others = [c for c in spec.KEPT_COLUMNS if c not in (spec.KEY, spec.NAME)]
    s1 = []
    for c in spec.KEPT_COLUMNS:
        v = _nz(c)
        if c in spec.NUTRIENTS:
            v = _dbl(f"({v})")
        elif c == spec.TIME:
            v = _lng(f"({v})")
        s1.append(f"{v} AS {c}")
    non_empty = " OR ".join(f"{c} IS NOT NULL" for c in others)
    return f"""s1 AS (SELECT {', '.join(s1)} FROM {source}),
s5 AS (
    SELECT * FROM s1
    WHERE code IS NOT NULL AND product_name IS NOT NULL AND ({non_empty}) AND {_in_bounds()}
),
valid AS (
    SELECT code, last_modified_t, product_name, brands, labels_en, countries_en, food_groups_en, categories_en,
        CASE WHEN lower(nutriscore_grade) IN ('a', 'b', 'c', 'd', 'e') THEN lower(nutriscore_grade) END AS nutriscore_grade,
        list_transform(string_split(ingredients_tags, ','), lambda x: regexp_replace(trim(x, ' '), '^[a-z]{{2}}:', '')) AS ingredients_tags,
        {NUTRIENT_COLS}
    FROM s5
)"""


def _newest_first_order() -> str:
    order = ["last_modified_t DESC"] + [
        (f"array_to_string({c}, ',') ASC NULLS LAST" if c == spec.TAGS else f"{c} ASC NULLS LAST")
        for c in spec.SILVER_COLUMNS
        if c not in (spec.KEY, spec.TIME)
    ]
    return ", ".join(order)


def _one_per_code(valid: str = "valid") -> str:
    order = ["last_modified_t DESC"] + [
        (f"array_to_string({c}, ',') ASC NULLS LAST" if c == spec.TAGS else f"{c} ASC NULLS LAST")
        for c in spec.SILVER_COLUMNS
        if c not in (spec.KEY, spec.TIME)
    ]
    return f"""one AS (
    SELECT {SILVER_COLS} FROM {valid} WHERE last_modified_t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY {', '.join(order)}) = 1
)"""


def _merge(source: str = "one", target: str = "silver_products") -> str:
    return f"""SELECT s.* FROM {target} t JOIN {source} s ON t.code = s.code
UNION ALL
SELECT t.* FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE s.code = t.code)
UNION ALL
SELECT s.* FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.code = s.code)"""


MARK = f"(SELECT max({_lng('last_modified_t')}) FROM committed)"

SELECT_COLUMNS = f"SELECT {KEPT_COLS} FROM product_dump"

REQUIRE_NON_EMPTY = f"""SELECT {DUMP_COLS} FROM product_dump
WHERE code IS NOT NULL AND code <> '' AND product_name IS NOT NULL AND product_name <> ''"""

NULLIFY_SENTINELS = f"SELECT {NULLIFIED_DUMP} FROM product_dump"

CAST_LENIENT = f"""SELECT code, {_lng('last_modified_t')} AS last_modified_t,
    {', '.join(f'{_dbl(n)} AS {n}' for n in spec.NUTRIENTS)}
FROM product_dump"""

FILTER_RANGES = f"""WITH c AS (
    SELECT code, last_modified_t, {', '.join(f'{_dbl(n)} AS {n}' for n in spec.NUTRIENTS)} FROM product_dump
)
SELECT * FROM c WHERE {_in_bounds()}"""

FILTER_QUANTILE_OUTLIERS = f"""WITH c AS (
    SELECT code, last_modified_t, {', '.join(f'{_dbl(n)} AS {n}' for n in spec.NUTRIENTS)} FROM product_dump
),
v AS (
    {' UNION ALL '.join(f"SELECT '{n}' AS nutrient, {n} AS value FROM c WHERE {n} IS NOT NULL" for n in spec.NUTRIENTS)}
),
r AS (
    SELECT nutrient, value, count(*) OVER (PARTITION BY nutrient ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        count(*) OVER (PARTITION BY nutrient) AS total
    FROM v
),
cuts AS (SELECT nutrient, min(value) AS cut FROM r WHERE cum * 100 >= 99 * total GROUP BY nutrient)
SELECT c.* FROM c WHERE {' AND '.join(f"(c.{n} IS NULL OR c.{n} <= coalesce((SELECT cut FROM cuts WHERE nutrient = '{n}'), c.{n}))" for n in spec.NUTRIENTS)}"""

ROW_NULL_RATIO = f"""WITH n AS (SELECT {NULLIFIED_DUMP} FROM product_dump),
c AS (
    SELECT code, product_name,
        CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in spec.DUMP_COLUMNS if c not in (spec.KEY, spec.NAME))} AS INTEGER) AS null_count
    FROM n
)
SELECT code, product_name, null_count, {_rate('null_count', '23')} AS null_share FROM c"""

DROP_EMPTY_ROWS = f"""WITH n AS (SELECT {NULLIFIED_DUMP} FROM product_dump)
SELECT * FROM n WHERE {' OR '.join(f'{c} IS NOT NULL' for c in spec.DUMP_COLUMNS if c not in (spec.KEY, spec.NAME))}"""

NORMALIZE_GRADE = """SELECT code, CASE WHEN lower(nutriscore_grade) IN ('a', 'b', 'c', 'd', 'e') THEN lower(nutriscore_grade) END AS nutriscore_grade
FROM product_dump"""

PARSE_INGREDIENT_TAGS = """SELECT code, list_transform(string_split(ingredients_tags, ','), lambda x: regexp_replace(trim(x, ' '), '^[a-z]{2}:', '')) AS ingredients_tags
FROM product_dump"""

_TIMED_DUMP = f"""timed AS (SELECT *, {_lng('last_modified_t')} AS _t FROM product_dump WHERE code IS NOT NULL)"""

LATEST_PER_CODE_KEEP_TIES = f"""WITH {_TIMED_DUMP}
SELECT {DUMP_COLS} FROM timed WHERE _t IS NOT NULL
QUALIFY _t = max(_t) OVER (PARTITION BY code)"""

LATEST_PER_CODE_FIRST = f"""WITH {_TIMED_DUMP}
SELECT {DUMP_COLS} FROM timed WHERE _t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY _t DESC, {', '.join(f'{c} ASC NULLS LAST' for c in spec.DUMP_COLUMNS if c != spec.KEY)}) = 1"""

SAMPLE_BY_CODE = f"""SELECT {DUMP_COLS} FROM product_dump
WHERE code IS NOT NULL
  AND ('0x' || substr(md5('42:' || code), 1, 8))::UBIGINT < 0.01 * 4294967296"""

PREVIEW_NAMES = """SELECT code, product_name FROM product_dump WHERE product_name IS NOT NULL
ORDER BY code ASC NULLS LAST, product_name ASC LIMIT 10"""

TABLE_SUMMARY = "SELECT count(*)::BIGINT AS row_count, 25::INTEGER AS column_count FROM product_dump"

COLUMN_NULL_RATES = f"""WITH n AS (SELECT {NULLIFIED_DUMP} FROM product_dump),
c AS (SELECT count(*) AS total, {', '.join(f'count(*) FILTER (WHERE {c} IS NULL) AS {c}' for c in spec.DUMP_COLUMNS)} FROM n)
{' UNION ALL '.join(f"SELECT '{c}' AS col_name, {_rate(c, 'total')} AS null_rate FROM c" for c in spec.DUMP_COLUMNS)}"""

SILVER_NULL_RATES = f"""WITH c AS (SELECT count(*) AS total, {', '.join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in spec.SILVER_COLUMNS)} FROM silver_products)
{' UNION ALL '.join(f"""SELECT '{c}' AS col_name, {_rate(f'"{c}"', 'total')} AS null_rate FROM c""" for c in spec.SILVER_COLUMNS)}"""

NUTRIENT_QUANTILES_EXACT = f"""WITH n AS (
    SELECT {', '.join(f'{_dbl(_nz(c))} AS {c}' for c in spec.NUTRIENTS)}
    FROM product_dump
    WHERE {_nz('code')} IS NOT NULL AND {_nz('product_name')} IS NOT NULL
),
v AS (
    {' UNION ALL '.join(f"SELECT '{c}' AS nutrient, {c} AS value FROM n WHERE {c} IS NOT NULL" for c in spec.NUTRIENTS)}
),
r AS (
    SELECT nutrient, value, count(*) OVER (PARTITION BY nutrient ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        count(*) OVER (PARTITION BY nutrient) AS total
    FROM v
),
grid AS (
    SELECT nutrient, p, p10k FROM (VALUES {', '.join(f"('{c}')" for c in spec.NUTRIENTS)}) AS a(nutrient)
    CROSS JOIN (VALUES (0.25, 2500), (0.5, 5000), (0.75, 7500), (0.95, 9500), (0.99, 9900)) AS b(p, p10k)
)
SELECT g.nutrient, g.p::DOUBLE AS p, (SELECT min(r.value) FROM r WHERE r.nutrient = g.nutrient AND r.cum * 10000 >= g.p10k * r.total) AS value
FROM grid g"""

DUPLICATE_STATS = """WITH k AS (SELECT code, count(*) AS n FROM product_dump GROUP BY code)
SELECT sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_codes, (sum(n) - count(*))::BIGINT AS surplus_rows,
    (sum(n) - count(*))::DOUBLE / sum(n) AS surplus_share
FROM k"""

DUPLICATE_CODES = f"""SELECT code, count(*)::BIGINT AS rows, min({_lng('last_modified_t')}) AS oldest_t, max({_lng('last_modified_t')}) AS latest_t
FROM product_dump GROUP BY code HAVING count(*) > 1"""

DISTINCT_COUNTS = f"""WITH n AS (SELECT {NULLIFIED_DUMP} FROM product_dump)
SELECT {', '.join(f'count(DISTINCT {c})::BIGINT AS {c}' for c in spec.CATEGORICAL_COLUMNS)} FROM n"""

GRADE_VALUE_COUNTS = "SELECT nutriscore_grade, count(*)::BIGINT AS count FROM product_dump GROUP BY nutriscore_grade"

_IN_RANGE_DUMP = f"""n AS (SELECT {NULLIFIED_DUMP} FROM product_dump),
c AS (
    SELECT brands, categories_en, {', '.join(f'{_dbl(x)} AS {x}' for x in spec.NUTRIENTS)}
    FROM n WHERE code IS NOT NULL AND product_name IS NOT NULL
),
kept AS (SELECT * FROM c WHERE {_in_bounds()})"""

TOP_BRANDS = f"""WITH {_IN_RANGE_DUMP},
g AS (SELECT brands, count(*)::BIGINT AS count FROM kept GROUP BY brands)
SELECT row_number() OVER (ORDER BY count DESC, brands ASC NULLS LAST)::INTEGER AS rank, brands, count
FROM g QUALIFY rank <= 10"""

TOP_CATEGORIES = f"""WITH {_IN_RANGE_DUMP},
g AS (SELECT categories_en, count(*)::BIGINT AS count FROM kept GROUP BY categories_en)
SELECT row_number() OVER (ORDER BY count DESC, categories_en ASC NULLS LAST)::INTEGER AS rank, categories_en, count
FROM g QUALIFY rank <= 10"""

MODIFICATION_TIME_RANGE = f"""WITH t AS (SELECT {_lng('last_modified_t')} AS t FROM product_dump)
SELECT strftime(make_timestamp(min(t) * 1000000), '%Y-%m-%d %H:%M:%S') AS min_date,
       strftime(make_timestamp(max(t) * 1000000), '%Y-%m-%d %H:%M:%S') AS max_date
FROM t"""

COUNTS_BY_YEAR = f"""WITH t AS (SELECT {_lng('last_modified_t')} AS t FROM product_dump)
SELECT year(make_timestamp(t * 1000000))::INTEGER AS year, count(*)::BIGINT AS count FROM t GROUP BY 1"""

_SILVER_MEANS = ", ".join(f"avg({n}) AS {spec.NUTRIENT_MEAN_NAMES[n]}" for n in spec.NUTRIENTS)
_SCORE = "CASE nutriscore_grade WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 WHEN 'd' THEN 4 WHEN 'e' THEN 5 END"

BRAND_NUTRITION_PROFILE = f"""WITH b AS (
    SELECT unnest({_items('brands')}) AS brand, countries_en, {NUTRIENT_COLS}, {_SCORE} AS score FROM silver_products
),
bc AS (SELECT brand, unnest({_items('countries_en')}) AS country, {NUTRIENT_COLS}, score FROM b)
SELECT brand, country, count(*)::BIGINT AS products, {_SILVER_MEANS}, avg(score) AS avg_grade_score
FROM bc GROUP BY brand, country HAVING count(*) >= 5"""

BRAND_NUTRITION_PROFILE_OVERALL = f"""WITH b AS (
    SELECT unnest({_items('brands')}) AS brand, {NUTRIENT_COLS}, {_SCORE} AS score FROM silver_products
)
SELECT brand, count(*)::BIGINT AS products, {_SILVER_MEANS}, avg(score) AS avg_grade_score
FROM b GROUP BY brand HAVING count(*) >= 5"""

BRAND_RANKINGS_BY_COUNTRY = f"""WITH p AS ({BRAND_NUTRITION_PROFILE})
SELECT country, row_number() OVER (PARTITION BY country ORDER BY avg_grade_score ASC NULLS LAST, products DESC, brand ASC)::INTEGER AS rank,
    brand, products, avg_grade_score
FROM p QUALIFY rank <= 10"""

GRADE_BY_COUNTRY = f"""WITH c AS (
    SELECT unnest({_items('countries_en')}) AS country, nutriscore_grade FROM silver_products WHERE nutriscore_grade IS NOT NULL
)
SELECT country, nutriscore_grade, count(*)::BIGINT AS products FROM c GROUP BY country, nutriscore_grade"""

TOP_INGREDIENTS_BY_GRADE = f"""WITH i AS (
    SELECT nutriscore_grade, unnest({_arr_items('ingredients_tags')}) AS ingredient FROM silver_products WHERE nutriscore_grade IS NOT NULL
),
g AS (SELECT nutriscore_grade, ingredient, count(*)::BIGINT AS products FROM i GROUP BY nutriscore_grade, ingredient)
SELECT nutriscore_grade, row_number() OVER (PARTITION BY nutriscore_grade ORDER BY products DESC, ingredient ASC)::INTEGER AS rank,
    ingredient, products
FROM g QUALIFY rank <= 10"""

NUTRIENT_MEANS_BY_GRADE = f"""SELECT nutriscore_grade, count(*)::BIGINT AS products, {_SILVER_MEANS}
FROM silver_products GROUP BY nutriscore_grade"""

COUNTRY_PRODUCT_COUNTS = f"""WITH c AS (SELECT unnest({_items('countries_en')}) AS country FROM silver_products)
SELECT country, count(*)::BIGINT AS products FROM c GROUP BY country"""

INGREDIENT_FREQUENCY = f"""WITH c AS (SELECT unnest({_arr_items('ingredients_tags')}) AS ingredient FROM silver_products)
SELECT ingredient, count(*)::BIGINT AS products FROM c GROUP BY ingredient"""

LABEL_FREQUENCY = f"""WITH c AS (SELECT unnest({_items('labels_en')}) AS label FROM silver_products)
SELECT label, count(*)::BIGINT AS products FROM c GROUP BY label"""

BRONZE_READ_COMMITTED = f"""WITH {COMMITTED_BRONZE}
SELECT * FROM committed"""

BRONZE_HIGH_WATERMARK = f"""WITH {COMMITTED_BRONZE}
SELECT {MARK} AS high_watermark"""

WATERMARK_SKIPS = f"""WITH {COMMITTED_BRONZE},
m AS (SELECT {MARK} AS mark),
r AS (
    SELECT CASE WHEN m.mark IS NULL OR {_lng('last_modified_t')} > m.mark THEN 'appended'
                WHEN {_lng('last_modified_t')} IS NULL THEN 'no_time' ELSE 'at_or_below_mark' END AS reason
    FROM product_dump, m
)
SELECT reason, count(*)::BIGINT AS rows FROM r GROUP BY reason"""

LATE_REVISIONS_REPORT = f"""WITH {COMMITTED_BRONZE},
t AS (SELECT ingest_at_t AS load_stamp, {_lng('last_modified_t')} AS t FROM committed),
per_load AS (SELECT load_stamp, max(t) AS mx FROM t GROUP BY load_stamp),
prior AS (
    SELECT load_stamp, max(mx) OVER (ORDER BY load_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM per_load
)
SELECT t.load_stamp, count(*)::BIGINT AS rows, count(*) FILTER (WHERE t.t IS NULL)::BIGINT AS untimed_rows,
    count(*) FILTER (WHERE p.prior IS NOT NULL AND t.t <= p.prior)::BIGINT AS late_rows
FROM t JOIN prior p USING (load_stamp) GROUP BY t.load_stamp"""

LOAD_HISTORY = """WITH counts AS (SELECT ingest_at_t, count(*) AS n FROM bronze_products GROUP BY ingest_at_t)
SELECT DISTINCT l.table_name, l.version, l.committed_at, l.operation, l.write_mode,
    CASE WHEN l.table_name = 'bronze_products' THEN coalesce(c.n, 0) END::BIGINT AS rows_added
FROM commit_log l LEFT JOIN counts c ON c.ingest_at_t = l.load_stamp"""

LAYER_SUMMARY = f"""WITH {COMMITTED_BRONZE}
SELECT 'bronze' AS layer, count(*)::BIGINT AS row_count, 18::INTEGER AS column_count FROM committed
UNION ALL
SELECT 'silver', count(*)::BIGINT, 17::INTEGER FROM silver_products"""

CLEAN_PRODUCTS = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')}
SELECT * FROM valid WHERE last_modified_t IS NOT NULL
QUALIFY last_modified_t = max(last_modified_t) OVER (PARTITION BY code)"""

SILVER_FIRST_WRITE = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
{_one_per_code()}
SELECT * FROM one"""

SILVER_UPSERT = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
{_one_per_code()}
{_merge()}"""

SILVER_UPSERT_METRICS = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
{_one_per_code()}
SELECT (SELECT count(*) FROM one)::BIGINT AS source_rows,
    (SELECT count(*) FROM silver_products t WHERE EXISTS (SELECT 1 FROM one s WHERE s.code = t.code))::BIGINT AS rows_updated,
    (SELECT count(*) FROM one s WHERE NOT EXISTS (SELECT 1 FROM silver_products t WHERE t.code = s.code))::BIGINT AS rows_inserted,
    (SELECT count(*) FROM silver_products t WHERE NOT EXISTS (SELECT 1 FROM one s WHERE s.code = t.code))::BIGINT AS rows_copied"""

SILVER_REFRESH_RUN = f"""WITH {COMMITTED_BRONZE},
m AS (SELECT {MARK} AS mark),
enlarged AS (
    SELECT {KEPT_COLS} FROM committed
    UNION ALL
    SELECT {KEPT_COLS} FROM product_dump, m WHERE m.mark IS NULL OR {_lng('last_modified_t')} > m.mark
),
{_valid_rows('enlarged')},
{_one_per_code()}
{_merge()}"""

SILVER_INCREMENTAL_UPDATE = f"""WITH fresh AS (
    SELECT * FROM bronze_products WHERE ingest_at_t IN (
        SELECT load_stamp FROM commit_log WHERE table_name = 'bronze_products'
          AND committed_at > (SELECT max(committed_at) FROM commit_log WHERE table_name = 'silver_products')
    )
),
{_valid_rows('fresh')},
{_one_per_code()}
{_merge()}"""

CLEANING_REJECTS = f"""WITH {COMMITTED_BRONZE},
v AS (
    SELECT *, {', '.join(f"{_dbl(_nz(n))} AS _{n}" for n in spec.NUTRIENTS)},
        {_lng(_nz('last_modified_t'))} AS _t
    FROM committed
),
r AS (
    SELECT *, CASE
        WHEN {_nz('code')} IS NULL OR {_nz('product_name')} IS NULL THEN 'missing_code_or_name'
        WHEN {' AND '.join((f'_{c} IS NULL' if c in spec.NUTRIENTS else ('_t IS NULL' if c == spec.TIME else f'{_nz(c)} IS NULL')) for c in spec.KEPT_COLUMNS if c not in (spec.KEY, spec.NAME))} THEN 'empty_row'
        WHEN NOT ({_in_bounds('_')}) THEN 'out_of_range'
        WHEN _t IS NULL THEN 'no_time'
    END AS reason
    FROM v
)
SELECT {KEPT_COLS}, ingest_at_t, reason FROM r WHERE reason IS NOT NULL"""

CLEANING_FUNNEL = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
{_one_per_code()},
s3 AS (SELECT * FROM s1 WHERE code IS NOT NULL AND product_name IS NOT NULL),
latest AS (
    SELECT * FROM valid WHERE last_modified_t IS NOT NULL
    QUALIFY last_modified_t = max(last_modified_t) OVER (PARTITION BY code)
)
SELECT 0::INTEGER AS step, 'input' AS name, (SELECT count(*) FROM committed)::BIGINT AS rows_out
UNION ALL SELECT 1, 'required', (SELECT count(*) FROM s3)
UNION ALL SELECT 2, 'non_empty', (SELECT count(*) FROM s3 WHERE {' OR '.join(f'{c} IS NOT NULL' for c in spec.KEPT_COLUMNS if c not in (spec.KEY, spec.NAME))})
UNION ALL SELECT 3, 'in_range', (SELECT count(*) FROM s5)
UNION ALL SELECT 4, 'timed', (SELECT count(*) FROM s5 WHERE last_modified_t IS NOT NULL)
UNION ALL SELECT 5, 'latest', (SELECT count(*) FROM latest)
UNION ALL SELECT 6, 'one_per_code', (SELECT count(*) FROM one)"""

STREAM_DUMP_TO_SILVER = f"""WITH {_valid_rows('product_dump')},
{_one_per_code()}
SELECT * FROM one"""

STREAM_GRADE_COUNTRY_COUNTS = f"""WITH {_valid_rows('product_dump')},
c AS (
    SELECT unnest({_items('countries_en')}) AS country, nutriscore_grade FROM valid
    WHERE last_modified_t IS NOT NULL AND nutriscore_grade IS NOT NULL
)
SELECT country, nutriscore_grade, count(*)::BIGINT AS rows FROM c GROUP BY country, nutriscore_grade"""

SILVER_REFRESH_INCREMENTAL = f"""WITH {COMMITTED_BRONZE},
m AS (SELECT {MARK} AS mark),
fresh AS (
    SELECT {KEPT_COLS} FROM bronze_products WHERE ingest_at_t IN (
        SELECT load_stamp FROM commit_log WHERE table_name = 'bronze_products'
          AND committed_at > (SELECT max(committed_at) FROM commit_log WHERE table_name = 'silver_products')
    )
    UNION ALL
    SELECT {KEPT_COLS} FROM product_dump, m WHERE m.mark IS NULL OR {_lng('last_modified_t')} > m.mark
),
{_valid_rows('fresh')},
{_one_per_code()},
contested AS (
    SELECT {SILVER_COLS} FROM silver_products WHERE code IN (SELECT code FROM one)
    UNION ALL
    SELECT {SILVER_COLS} FROM one
),
best AS (SELECT * FROM contested QUALIFY row_number() OVER (PARTITION BY code ORDER BY {_newest_first_order()}) = 1)
SELECT {SILVER_COLS} FROM silver_products t WHERE NOT EXISTS (SELECT 1 FROM one s WHERE s.code = t.code)
UNION ALL
SELECT {SILVER_COLS} FROM best"""

SILVER_HISTORY = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
pairs AS (SELECT code, last_modified_t AS t, count(*) AS n FROM valid WHERE last_modified_t IS NOT NULL GROUP BY code, last_modified_t)
SELECT code, t AS valid_from, lead(t) OVER (PARTITION BY code ORDER BY t) AS valid_to, n::BIGINT AS revisions FROM pairs"""

BRAND_SPELLINGS = f"""WITH c AS (SELECT unnest({_items(f"({_nz('brands')})")}) AS spelling FROM product_dump),
n AS (SELECT spelling, count(*)::BIGINT AS products FROM c GROUP BY spelling)
SELECT spelling, first_value(spelling) OVER (PARTITION BY lower(spelling) ORDER BY products DESC, spelling) AS brand, products FROM n"""

INGREDIENT_PAIRS = f"""WITH r AS (SELECT row_number() OVER () AS id, {_arr_items('ingredients_tags')} AS items FROM silver_products),
c AS (SELECT id, unnest(items) AS item FROM r),
n AS (SELECT item, count(*) AS n FROM c GROUP BY item),
p AS (
    SELECT a.item AS a, b.item AS b, count(*)::BIGINT AS products
    FROM c a JOIN c b ON a.id = b.id AND a.item < b.item GROUP BY a.item, b.item HAVING count(*) >= 5
)
SELECT a AS ingredient_a, b AS ingredient_b, products,
       products::DOUBLE * (SELECT count(DISTINCT id) FROM c) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.item = a JOIN n nb ON nb.item = b"""

GRADE_MIX_BY_YEAR = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
v AS (
    SELECT *, year(make_timestamp(last_modified_t * 1000000))::INT AS y FROM valid
    WHERE last_modified_t BETWEEN -62135596800 AND 253402300799
),
years AS (SELECT DISTINCT y AS at_year FROM v),
standing AS (
    SELECT at_year, nutriscore_grade FROM years JOIN v ON y <= at_year
    QUALIFY row_number() OVER (PARTITION BY at_year, code ORDER BY {_newest_first_order()}) = 1
)
SELECT at_year AS year, nutriscore_grade, count(*)::BIGINT AS products FROM standing GROUP BY at_year, nutriscore_grade"""


def _line(prefix: str = "") -> str:
    """All silver columns as one comparable value."""
    return f"row({', '.join(prefix + c for c in spec.SILVER_COLUMNS)})"


RECONCILE_SILVER = f"""WITH {COMMITTED_BRONZE},
{_valid_rows('committed')},
{_one_per_code()},
s AS (SELECT code, last_modified_t AS bronze_t, {_line()} AS line FROM one),
t AS (
    SELECT p.code, max(p.last_modified_t) AS silver_t, count(*)::BIGINT AS silver_rows,
           bool_and({_line("p.")} IS NOT DISTINCT FROM s.line) AS same
    FROM silver_products p LEFT JOIN s ON s.code = p.code GROUP BY p.code
)
SELECT code, CASE WHEN t.silver_rows IS NULL THEN 'missing' WHEN bronze_t IS NULL THEN 'unsourced'
                  WHEN silver_t < bronze_t THEN 'stale' WHEN silver_t > bronze_t THEN 'ahead'
                  WHEN NOT same THEN 'differs' ELSE 'repeated' END AS status,
       bronze_t, silver_t, coalesce(silver_rows, 0)::BIGINT AS silver_rows
FROM s FULL JOIN t USING (code) WHERE NOT coalesce(same AND silver_rows = 1, false)"""

# Query name -> reference SQL, for every query whose result is fully determined.
BY_QUERY = {
    "select_columns": SELECT_COLUMNS,
    "require_non_empty": REQUIRE_NON_EMPTY,
    "nullify_sentinels": NULLIFY_SENTINELS,
    "cast_lenient": CAST_LENIENT,
    "filter_ranges": FILTER_RANGES,
    "filter_quantile_outliers": FILTER_QUANTILE_OUTLIERS,
    "row_null_ratio": ROW_NULL_RATIO,
    "drop_empty_rows": DROP_EMPTY_ROWS,
    "normalize_grade": NORMALIZE_GRADE,
    "parse_ingredient_tags": PARSE_INGREDIENT_TAGS,
    "latest_per_code_keep_ties": LATEST_PER_CODE_KEEP_TIES,
    "latest_per_code_first": LATEST_PER_CODE_FIRST,
    "sample_by_code": SAMPLE_BY_CODE,
    "preview_names": PREVIEW_NAMES,
    "table_summary": TABLE_SUMMARY,
    "column_null_rates": COLUMN_NULL_RATES,
    "silver_null_rates": SILVER_NULL_RATES,
    "nutrient_quantiles_exact": NUTRIENT_QUANTILES_EXACT,
    "duplicate_stats": DUPLICATE_STATS,
    "duplicate_codes": DUPLICATE_CODES,
    "distinct_counts": DISTINCT_COUNTS,
    "grade_value_counts": GRADE_VALUE_COUNTS,
    "top_brands": TOP_BRANDS,
    "top_categories": TOP_CATEGORIES,
    "modification_time_range": MODIFICATION_TIME_RANGE,
    "counts_by_year": COUNTS_BY_YEAR,
    "brand_nutrition_profile": BRAND_NUTRITION_PROFILE,
    "brand_nutrition_profile_overall": BRAND_NUTRITION_PROFILE_OVERALL,
    "grade_by_country": GRADE_BY_COUNTRY,
    "brand_rankings_by_country": BRAND_RANKINGS_BY_COUNTRY,
    "top_ingredients_by_grade": TOP_INGREDIENTS_BY_GRADE,
    "nutrient_means_by_grade": NUTRIENT_MEANS_BY_GRADE,
    "country_product_counts": COUNTRY_PRODUCT_COUNTS,
    "ingredient_frequency": INGREDIENT_FREQUENCY,
    "label_frequency": LABEL_FREQUENCY,
    "bronze_read_committed": BRONZE_READ_COMMITTED,
    "bronze_high_watermark": BRONZE_HIGH_WATERMARK,
    "watermark_skips": WATERMARK_SKIPS,
    "late_revisions_report": LATE_REVISIONS_REPORT,
    "load_history": LOAD_HISTORY,
    "layer_summary": LAYER_SUMMARY,
    "clean_products": CLEAN_PRODUCTS,
    "silver_first_write": SILVER_FIRST_WRITE,
    "silver_upsert": SILVER_UPSERT,
    "silver_upsert_metrics": SILVER_UPSERT_METRICS,
    "silver_refresh_run": SILVER_REFRESH_RUN,
    "silver_incremental_update": SILVER_INCREMENTAL_UPDATE,
    "silver_refresh_incremental": SILVER_REFRESH_INCREMENTAL,
    "silver_history": SILVER_HISTORY,
    "cleaning_rejects": CLEANING_REJECTS,
    "cleaning_funnel": CLEANING_FUNNEL,
    "brand_spellings": BRAND_SPELLINGS,
    "ingredient_pairs": INGREDIENT_PAIRS,
    "grade_mix_by_year": GRADE_MIX_BY_YEAR,
    "reconcile_silver": RECONCILE_SILVER,
    "stream_dump_to_silver": STREAM_DUMP_TO_SILVER,
    "stream_grade_country_counts": STREAM_GRADE_COUNTRY_COUNTS,
}
