"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each constant is a single DuckDB ``SELECT`` over the nine source tables
(registered as views under their source names) that returns the same rows
as the job of the same name. The tests run both and compare them; they are
kept here, beside the jobs, so a change to a model and to its statement of
intent are reviewed together. Ties that a model may break any way are broken
here exactly as the model does (remaining columns ascending, NULLs first).

The category and product dimensions have no reference SQL: their ids are a
FarmHash fingerprint that DuckDB does not provide; they are checked against
known fingerprints instead.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Unicode white space at either end of a text, as a regular expression.
STRIP = r"'^[\t\n\v\f\r\x{85}\pZ]+|[\t\n\v\f\r\x{85}\pZ]+$'"


def _load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _norm(expr: str) -> str:
    return f"lower(regexp_replace({expr}, {STRIP}, '', 'g'))"


def _utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


STAGED_CUSTOMERS = _load("staged_customers")
STAGED_SELLERS = _load("staged_sellers")
STAGED_GEOLOCATION = _load("staged_geolocation")
STAGED_ORDERS = _load("staged_orders")
STAGED_ORDER_ITEMS = _load("staged_order_items")
STAGED_ORDER_PAYMENTS = _load("staged_order_payments")
STAGED_ORDER_REVIEWS = _load("staged_order_reviews")
STAGED_PRODUCTS = _load("staged_products")
STAGED_CATEGORY_TRANSLATION = _load("staged_category_translation")

DIM_CUSTOMERS = f"""
WITH s AS ({STAGED_CUSTOMERS}
)
SELECT customer_id, customer_unique_id,
       COALESCE(customer_zip_code_prefix, 0) AS customer_zip_code_prefix,
       COALESCE(customer_city, 'Unknown') AS customer_city,
       COALESCE(customer_state, 'Unknown') AS customer_state
FROM s
"""

DIM_SELLERS = f"""
WITH s AS ({STAGED_SELLERS}
)
SELECT seller_id,
       COALESCE(seller_zip_code_prefix, 0) AS seller_zip_code_prefix,
       COALESCE(seller_city, 'Unknown') AS seller_city,
       COALESCE(seller_state, 'Unknown') AS seller_state
FROM s
"""

DIM_GEOLOCATION = f"""
WITH s AS ({STAGED_GEOLOCATION}
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY geolocation_zip_code_prefix
    ORDER BY geolocation_lat ASC NULLS FIRST, geolocation_lng ASC NULLS FIRST,
             geolocation_city ASC NULLS FIRST, geolocation_state ASC NULLS FIRST) AS rn
  FROM s
)
SELECT geolocation_zip_code_prefix,
       COALESCE(geolocation_lat, 0.0) AS geolocation_lat,
       COALESCE(geolocation_lng, 0.0) AS geolocation_lng,
       COALESCE(geolocation_city, 'Unknown') AS geolocation_city,
       COALESCE(geolocation_state, 'Unknown') AS geolocation_state
FROM ranked WHERE rn = 1
"""

ORDERS_FACT = f"""
WITH c AS ({DIM_CUSTOMERS}
), o AS ({STAGED_ORDERS}
)
SELECT o.order_id, o.customer_id,
       COALESCE(c.customer_unique_id, 'Unknown') AS customer_unique_id,
       o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
"""

ORDER_ITEMS_FACT = f"""
WITH s AS ({STAGED_ORDER_ITEMS}
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY shipping_limit_date DESC NULLS LAST, product_id ASC NULLS FIRST,
             seller_id ASC NULLS FIRST, shipping_limit_date ASC NULLS FIRST,
             price ASC NULLS FIRST, freight_value ASC NULLS FIRST) AS rn
  FROM s
)
SELECT order_id, order_item_id, product_id, seller_id,
       {_utc_date("shipping_limit_date")} AS shipping_limit_date, price, freight_value
FROM ranked WHERE rn = 1
"""

ORDER_PAYMENTS_FACT = f"""
WITH s AS ({STAGED_ORDER_PAYMENTS}
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY payment_value DESC NULLS LAST, payment_sequential ASC NULLS FIRST,
             payment_type ASC NULLS FIRST, payment_installments ASC NULLS FIRST,
             payment_value ASC NULLS FIRST) AS rn
  FROM s
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM ranked WHERE rn = 1
"""

ORDERS_REVIEWS_FACT = f"""
WITH s AS ({STAGED_ORDER_REVIEWS}
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date DESC NULLS LAST, order_id ASC NULLS FIRST,
             review_score ASC NULLS FIRST, review_creation_date ASC NULLS FIRST,
             review_answer_timestamp ASC NULLS FIRST) AS rn
  FROM s
)
SELECT review_id, order_id, review_score,
       {_utc_date("review_creation_date")} AS review_creation_date, review_answer_timestamp
FROM ranked WHERE rn = 1
"""

ORDERS_FACT_DAY_RANGE = f"""
WITH f AS ({ORDERS_FACT}
)
SELECT * FROM f
WHERE {_utc_date("order_purchase_timestamp")} BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'
"""

ORDER_ITEMS_FACT_DATE_RANGE = f"""
WITH f AS ({ORDER_ITEMS_FACT}
)
SELECT * FROM f
WHERE shipping_limit_date BETWEEN DATE '2025-11-20' AND DATE '2025-11-30'
"""

CATEGORY_LOOKUP_MISSES = f"""
WITH names AS (
  SELECT {_norm("product_category_name")} AS n FROM product_category_name_translation_dataset
  UNION ALL SELECT 'pc_gamer'
  UNION ALL SELECT 'portateis_cozinha_e_preparadores_de_alimentos'
), p AS (
  SELECT product_category_name AS raw, {_norm("product_category_name")} AS n FROM products_dataset
)
SELECT COALESCE(raw, 'Unknown') AS product_category_name, count(*) AS products
FROM p
WHERE n IS NULL OR n NOT IN (SELECT n FROM names WHERE n IS NOT NULL)
GROUP BY 1
"""

CHECK_DUPLICATE_ORDERS = f"""
WITH f AS ({ORDERS_FACT}
)
SELECT order_id, count(*) AS cnt FROM f GROUP BY order_id HAVING count(*) > 1
"""

CHECK_MISSING_CUSTOMERS = f"""
WITH f AS ({ORDERS_FACT}
), c AS ({DIM_CUSTOMERS}
)
SELECT order_id FROM f WHERE customer_id NOT IN (SELECT customer_id FROM c)
"""

CHECK_BETWEEN = f"""
WITH i AS ({STAGED_ORDER_ITEMS}
), p AS ({STAGED_ORDER_PAYMENTS}
), r AS ({STAGED_ORDER_REVIEWS}
), d AS ({STAGED_PRODUCTS}
)
SELECT 'stg_order_items_dataset' AS table_name, 'price' AS column_name,
       CAST(price AS DOUBLE) AS value FROM i WHERE price < 0
UNION ALL
SELECT 'stg_order_items_dataset', 'freight_value', CAST(freight_value AS DOUBLE)
FROM i WHERE freight_value < 0
UNION ALL
SELECT 'stg_order_payments_dataset', 'payment_value', CAST(payment_value AS DOUBLE)
FROM p WHERE payment_value < 0
UNION ALL
SELECT 'stg_order_reviews_dataset', 'review_score', CAST(review_score AS DOUBLE)
FROM r WHERE review_score < 1 OR review_score > 5
UNION ALL
SELECT 'stg_products_dataset', 'product_photos_qty', CAST(product_photos_qty AS DOUBLE)
FROM d WHERE product_photos_qty < 0
UNION ALL
SELECT 'stg_products_dataset', 'product_weight_g', CAST(product_weight_g AS DOUBLE)
FROM d WHERE product_weight_g < 0
"""


def _not_null(table: str, column: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {source}"
    )


def _unique(table: str, column: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS check_name, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
    )


def _between(table: str, column: str, source: str, low: int, high: int | None) -> str:
    bad = f"{column} < {low}" + (f" OR {column} > {high}" if high is not None else "")
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"'expect_column_values_to_be_between' AS check_name, "
        f"count(*) FILTER (WHERE {bad}) AS failures FROM {source}"
    )


_STAGING_CHECKS = [
    _unique("stg_customers_dataset", "customer_id", "sc"),
    *[
        _not_null("stg_customers_dataset", c, "sc")
        for c in ("customer_id", "customer_unique_id", "customer_city", "customer_state")
    ],
    *[
        _not_null("stg_geolocation_dataset", c, "sg")
        for c in (
            "geolocation_zip_code_prefix",
            "geolocation_lat",
            "geolocation_lng",
            "geolocation_city",
            "geolocation_state",
        )
    ],
    _not_null("stg_order_items_dataset", "order_id", "si"),
    _not_null("stg_order_items_dataset", "product_id", "si"),
    _not_null("stg_order_items_dataset", "seller_id", "si"),
    _not_null("stg_order_items_dataset", "price", "si"),
    _between("stg_order_items_dataset", "price", "si", 0, None),
    _not_null("stg_order_items_dataset", "freight_value", "si"),
    _between("stg_order_items_dataset", "freight_value", "si", 0, None),
    _not_null("stg_order_payments_dataset", "order_id", "sp"),
    _not_null("stg_order_payments_dataset", "payment_type", "sp"),
    _not_null("stg_order_payments_dataset", "payment_value", "sp"),
    _between("stg_order_payments_dataset", "payment_value", "sp", 0, None),
    _not_null("stg_order_reviews_dataset", "review_id", "sr"),
    _not_null("stg_order_reviews_dataset", "order_id", "sr"),
    _not_null("stg_order_reviews_dataset", "review_score", "sr"),
    _between("stg_order_reviews_dataset", "review_score", "sr", 1, 5),
    _not_null("stg_order_reviews_dataset", "review_creation_date", "sr"),
    _unique("stg_orders_dataset", "order_id", "so"),
    *[
        _not_null("stg_orders_dataset", c, "so")
        for c in ("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    ],
    _unique("stg_product_category_name_translation_dataset", "product_category_name", "st"),
    _not_null("stg_product_category_name_translation_dataset", "product_category_name", "st"),
    _not_null(
        "stg_product_category_name_translation_dataset", "product_category_name_english", "st"
    ),
    _unique("stg_products_dataset", "product_id", "sd"),
    _not_null("stg_products_dataset", "product_id", "sd"),
    _between("stg_products_dataset", "product_photos_qty", "sd", 0, None),
    _between("stg_products_dataset", "product_weight_g", "sd", 0, None),
    _unique("stg_sellers_dataset", "seller_id", "ss"),
    *[_not_null("stg_sellers_dataset", c, "ss") for c in ("seller_id", "seller_city", "seller_state")],
]

SUITE_STAGING = f"""
WITH sc AS ({STAGED_CUSTOMERS}
), sg AS ({STAGED_GEOLOCATION}
), si AS ({STAGED_ORDER_ITEMS}
), sp AS ({STAGED_ORDER_PAYMENTS}
), sr AS ({STAGED_ORDER_REVIEWS}
), so AS ({STAGED_ORDERS}
), st AS ({STAGED_CATEGORY_TRANSLATION}
), sd AS ({STAGED_PRODUCTS}
), ss AS ({STAGED_SELLERS}
), checks AS (
{chr(10).join(("UNION ALL " if i else "") + q for i, q in enumerate(_STAGING_CHECKS))}
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       failures = 0 AS passed
FROM checks
"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "ingest_customers": STAGED_CUSTOMERS,
    "ingest_geolocation": STAGED_GEOLOCATION,
    "ingest_orders": STAGED_ORDERS,
    "ingest_order_items": STAGED_ORDER_ITEMS,
    "ingest_order_payments": STAGED_ORDER_PAYMENTS,
    "ingest_order_reviews": STAGED_ORDER_REVIEWS,
    "ingest_products": STAGED_PRODUCTS,
    "ingest_sellers": STAGED_SELLERS,
    "ingest_category_translation": STAGED_CATEGORY_TRANSLATION,
    "dim_customers": DIM_CUSTOMERS,
    "dim_sellers": DIM_SELLERS,
    "dim_geolocation": DIM_GEOLOCATION,
    "orders_fact": ORDERS_FACT,
    "order_items_fact": ORDER_ITEMS_FACT,
    "order_payments_fact": ORDER_PAYMENTS_FACT,
    "orders_reviews_fact": ORDERS_REVIEWS_FACT,
    "orders_fact_day_range": ORDERS_FACT_DAY_RANGE,
    "order_items_fact_date_range": ORDER_ITEMS_FACT_DATE_RANGE,
    "category_lookup_misses": CATEGORY_LOOKUP_MISSES,
    "check_duplicate_orders": CHECK_DUPLICATE_ORDERS,
    "check_missing_customers": CHECK_MISSING_CUSTOMERS,
    "check_between": CHECK_BETWEEN,
    "suite_staging": SUITE_STAGING,
}


# --- whole-mart statements ------------------------------------------------------------
# The category id is a fingerprint of the normalized name, so for counts of
# NULL ids and repeated ids the name itself stands for it.

CATEGORY_NAMES = f"""
WITH t AS (
  SELECT {_norm("product_category_name")} AS n, product_category_name_english AS e,
         product_category_name AS raw
  FROM product_category_name_translation_dataset
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY n ORDER BY e ASC NULLS FIRST, raw ASC NULLS FIRST) AS rn
  FROM t
)
SELECT n AS product_category_name,
       COALESCE({_norm("e")}, 'Unknown') AS product_category_name_translated
FROM ranked WHERE rn = 1
UNION ALL SELECT 'pc_gamer', 'PC Gamer'
UNION ALL SELECT 'portateis_cozinha_e_preparadores_de_alimentos', 'Kitchen Food Processors'
"""

PRODUCT_ROWS = f"""
WITH c AS ({CATEGORY_NAMES}
), p AS ({STAGED_PRODUCTS}
)
SELECT p.product_id,
       CASE WHEN c.product_category_name IS NULL THEN -1 ELSE 0 END AS category_found,
       COALESCE(p.product_category_name, 'Unknown') AS product_category_name
FROM p LEFT JOIN c ON {_norm("p.product_category_name")} = c.product_category_name
"""

_MART_TABLES = f"""
dc AS ({CATEGORY_NAMES}
), dp AS ({PRODUCT_ROWS}
), du AS ({DIM_CUSTOMERS}
), ds AS ({DIM_SELLERS}
), dg AS ({DIM_GEOLOCATION}
), fo AS ({ORDERS_FACT}
), fr AS ({ORDERS_REVIEWS_FACT}
), fi AS ({ORDER_ITEMS_FACT}
), fp AS ({ORDER_PAYMENTS_FACT}
)"""

_MART_CHECKS = [
    _unique("dim_product_category_translation", "product_category_name", "dc").replace(
        "'product_category_name' AS column_name", "'product_category_id' AS column_name"),
    _not_null("dim_product_category_translation", "product_category_name", "dc").replace(
        "'product_category_name' AS column_name", "'product_category_id' AS column_name"),
    _not_null("dim_product_category_translation", "product_category_name", "dc"),
    _not_null("dim_product_category_translation", "product_category_name_translated", "dc"),
    _unique("dim_products", "product_id", "dp"),
    _not_null("dim_products", "product_id", "dp"),
    _not_null("dim_products", "category_found", "dp").replace(
        "'category_found' AS column_name", "'product_category_id' AS column_name"),
    _not_null("dim_products", "product_category_name", "dp"),
    _unique("dim_customers", "customer_id", "du"),
    *[
        _not_null("dim_customers", c, "du")
        for c in ("customer_id", "customer_unique_id", "customer_city", "customer_state")
    ],
    _unique("dim_sellers", "seller_id", "ds"),
    *[_not_null("dim_sellers", c, "ds") for c in ("seller_id", "seller_city", "seller_state")],
    _unique("dim_geolocation", "geolocation_zip_code_prefix", "dg"),
    *[
        _not_null("dim_geolocation", c, "dg")
        for c in ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
    ],
    _unique("orders_fact", "order_id", "fo"),
    *[
        _not_null("orders_fact", c, "fo")
        for c in (
            "order_id",
            "customer_id",
            "customer_unique_id",
            "order_status",
            "order_purchase_timestamp",
        )
    ],
    "SELECT 'orders_fact' AS table_name, 'order_id' AS column_name, "
    "'assert_unique_orders' AS check_name, (SELECT count(*) FROM (SELECT order_id FROM fo "
    "GROUP BY order_id HAVING count(*) > 1)) AS failures",
    "SELECT 'orders_fact' AS table_name, 'customer_id' AS column_name, "
    "'missing_customers_test' AS check_name, (SELECT count(*) FROM fo "
    "WHERE customer_id NOT IN (SELECT customer_id FROM du)) AS failures",
    _unique("orders_reviews_fact", "review_id", "fr"),
    *[
        _not_null("orders_reviews_fact", c, "fr")
        for c in ("review_id", "order_id", "review_score", "review_creation_date")
    ],
    *[
        _not_null("order_items_fact", c, "fi")
        for c in ("order_id", "product_id", "seller_id", "price", "freight_value")
    ],
    *[_not_null("order_payments_fact", c, "fp") for c in ("order_id", "payment_type", "payment_value")],
]

_STAGING_TABLES = f"""
sc AS ({STAGED_CUSTOMERS}
), sg AS ({STAGED_GEOLOCATION}
), si AS ({STAGED_ORDER_ITEMS}
), sp AS ({STAGED_ORDER_PAYMENTS}
), sr AS ({STAGED_ORDER_REVIEWS}
), so AS ({STAGED_ORDERS}
), st AS ({STAGED_CATEGORY_TRANSLATION}
), sd AS ({STAGED_PRODUCTS}
), ss AS ({STAGED_SELLERS}
)"""


def _report(checks: list[str]) -> str:
    body = "\n".join(("UNION ALL " if i else "") + q for i, q in enumerate(checks))
    return (
        f"SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, "
        f"failures = 0 AS passed FROM (\n{body}\n)"
    )


SUITE_MART = f"""
WITH {_MART_TABLES}
{_report(_MART_CHECKS)}
"""

RUN_CHECKS = f"""
WITH {_STAGING_TABLES}, {_MART_TABLES}
{_report(_STAGING_CHECKS + _MART_CHECKS)}
"""

CHECK_NOT_NULL = f"""
WITH {_STAGING_TABLES}, {_MART_TABLES}
SELECT table_name, column_name, failures AS null_rows FROM (
{_report([q for q in _STAGING_CHECKS + _MART_CHECKS if "'not_null' AS check_name" in q])}
)
"""

_ROW_COUNTS = f"""
WITH {_MART_TABLES}
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM du) AS n
UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM ds)
UNION ALL SELECT 'dim_geolocation', (SELECT count(*) FROM dg)
UNION ALL SELECT 'dim_product_category_translation', (SELECT count(*) FROM dc)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dp)
UNION ALL SELECT 'orders_fact', (SELECT count(*) FROM fo)
UNION ALL SELECT 'order_items_fact', (SELECT count(*) FROM fi)
UNION ALL SELECT 'order_payments_fact', (SELECT count(*) FROM fp)
UNION ALL SELECT 'orders_reviews_fact', (SELECT count(*) FROM fr)
"""

BUILD_MART = f"""
SELECT table_name, CAST(n AS BIGINT) AS rows_written, CAST(n AS BIGINT) AS rows_total
FROM ({_ROW_COUNTS})
"""

MART_FULL_REFRESH = f"""
SELECT table_name, CAST(n AS BIGINT) AS row_count FROM ({_ROW_COUNTS})
"""

REFRESH_RERUN_UNCHANGED = f"""
SELECT table_name, CAST(n AS BIGINT) AS rows_before, CAST(n AS BIGINT) AS rows_after,
       TRUE AS unchanged
FROM ({_ROW_COUNTS})
"""

INGEST_ALL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, 'stg_{t}' AS staging_table, count(*) AS rows FROM {t}"
    for t in (
        "customers_dataset",
        "geolocation_dataset",
        "orders_dataset",
        "order_items_dataset",
        "order_payments_dataset",
        "order_reviews_dataset",
        "products_dataset",
        "sellers_dataset",
        "product_category_name_translation_dataset",
    )
)

STAGING_COLUMNS = _load("staging_columns")

ORPHAN_ITEMS = f"""
WITH {_MART_TABLES}
SELECT order_id, order_item_id, 'order' AS reference, order_id AS missing_id FROM fi
WHERE order_id NOT IN (SELECT order_id FROM fo WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_id, order_item_id, 'product', product_id FROM fi
WHERE product_id NOT IN (SELECT product_id FROM dp WHERE product_id IS NOT NULL)
UNION ALL
SELECT order_id, order_item_id, 'seller', seller_id FROM fi
WHERE seller_id NOT IN (SELECT seller_id FROM ds WHERE seller_id IS NOT NULL)
"""

PAYMENTS_UNDERSTATED = f"""
WITH s AS ({STAGED_ORDER_PAYMENTS}
), f AS ({ORDER_PAYMENTS_FACT}
), per AS (
  SELECT order_id, count(*) AS payments, sum(payment_value) AS total_paid
  FROM (SELECT DISTINCT * FROM s) GROUP BY order_id HAVING count(*) > 1
)
SELECT per.order_id, per.payments, per.total_paid, f.payment_value AS kept_value,
       per.total_paid - COALESCE(f.payment_value, 0.0) AS understated_by
FROM per LEFT JOIN f ON per.order_id = f.order_id
"""

CATEGORY_SALES_MONTHLY = f"""
WITH i AS ({ORDER_ITEMS_FACT}
), o AS (
  SELECT order_id, CAST(date_trunc('month', {_utc_date("min(order_purchase_timestamp)")}) AS DATE) AS month
  FROM orders_dataset GROUP BY order_id
), p AS (
  SELECT product_id, min({_norm("product_category_name")}) AS category FROM products_dataset GROUP BY product_id
), ranked AS (
  SELECT {_norm("product_category_name")} AS category, {_norm("product_category_name_english")} AS english,
         row_number() OVER (PARTITION BY {_norm("product_category_name")}
                            ORDER BY product_category_name_english NULLS FIRST) AS rn
  FROM product_category_name_translation_dataset
), names AS (
  SELECT category, min(english) AS english
  FROM (SELECT category, COALESCE(english, 'Unknown') AS english FROM ranked WHERE rn = 1
        UNION ALL SELECT 'pc_gamer', 'PC Gamer'
        UNION ALL SELECT 'portateis_cozinha_e_preparadores_de_alimentos', 'Kitchen Food Processors')
  GROUP BY category
)
SELECT o.month, COALESCE(p.category, 'Unknown') AS category,
       COALESCE(names.english, 'Unknown') AS category_english,
       count(DISTINCT i.order_id) AS orders, count(*) AS items,
       sum(COALESCE(price, 0.0)) AS revenue, sum(COALESCE(freight_value, 0.0)) AS freight
FROM i LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id)
LEFT JOIN names ON names.category = p.category
GROUP BY 1, 2, 3
"""

CUSTOMER_COHORTS = f"""
WITH f AS ({ORDERS_FACT}
), placed AS (
  SELECT order_id, min(order_purchase_timestamp) AS bought FROM f GROUP BY order_id
), months AS (
  SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', {_utc_date("bought")}) AS DATE) AS month
  FROM f JOIN placed USING (order_id)
  WHERE bought IS NOT NULL AND customer_unique_id <> 'Unknown'
), firsts AS (
  SELECT person, min(month) AS cohort_month FROM months GROUP BY person
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS customers
FROM months JOIN firsts USING (person) GROUP BY 1, 2
"""

SELLER_SCORECARD = f"""
WITH i AS ({ORDER_ITEMS_FACT}
), r AS ({ORDERS_REVIEWS_FACT}
), o AS (
  SELECT order_id, max(order_delivered_customer_date) AS delivered, max(order_estimated_delivery_date) AS estimated
  FROM orders_dataset GROUP BY order_id
), sold AS (
  SELECT seller_id, count(*) AS items, sum(COALESCE(price, 0.0)) AS revenue FROM i GROUP BY seller_id
), served AS (
  SELECT DISTINCT seller_id, order_id FROM i
), timely AS (
  SELECT seller_id, count(*) AS orders, count(delivered) AS delivered_orders,
         count(*) FILTER (delivered > estimated) AS late_orders
  FROM served LEFT JOIN o USING (order_id) GROUP BY seller_id
), scored AS (
  SELECT seller_id, avg(review_score) AS avg_score
  FROM served JOIN r USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY seller_id
)
SELECT seller_id, orders, items, revenue, delivered_orders, late_orders, avg_score
FROM sold JOIN timely USING (seller_id) LEFT JOIN scored USING (seller_id)
"""

ORDERS_STATUS_HISTORY = """
WITH states AS (
  SELECT DISTINCT order_id, order_status, order_purchase_timestamp AS bought, order_approved_at AS approved,
         order_delivered_carrier_date AS sent, order_delivered_customer_date AS delivered
  FROM orders_dataset
)
SELECT order_id, row_number() OVER (
         PARTITION BY order_id
         ORDER BY greatest(bought, approved, sent, delivered) NULLS FIRST, delivered NULLS FIRST, sent NULLS FIRST,
                  approved NULLS FIRST, bought NULLS FIRST, order_status NULLS FIRST) AS step,
       order_status, greatest(bought, approved, sent, delivered) AS reached_at, bought, approved, sent, delivered
FROM states
"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH a AS ({DIM_CUSTOMERS}
), b AS ({DIM_CUSTOMERS.replace("customers_dataset", "customers_next_dataset")}
), first AS (
  SELECT customer_id, min((customer_zip_code_prefix, customer_city, customer_state)) AS addr FROM a GROUP BY customer_id
), later AS (
  SELECT customer_id, min((customer_zip_code_prefix, customer_city, customer_state)) AS addr FROM b GROUP BY customer_id
), moved AS (
  SELECT later.* FROM later LEFT JOIN first USING (customer_id) WHERE first.addr IS DISTINCT FROM later.addr
), versions AS (
  SELECT first.customer_id, first.addr, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS valid_from,
         CASE WHEN moved.customer_id IS NOT NULL THEN TIMESTAMPTZ '2027-01-02 00:00:00+00' END AS valid_to
  FROM first LEFT JOIN moved USING (customer_id)
  UNION ALL
  SELECT customer_id, addr, TIMESTAMPTZ '2027-01-02 00:00:00+00', NULL FROM moved
)
SELECT customer_id, addr[1] AS customer_zip_code_prefix, addr[2] AS customer_city, addr[3] AS customer_state,
       valid_from, valid_to
FROM versions
"""

CUSTOMER_SEGMENTS = f"""
WITH f AS ({ORDERS_FACT}
), i AS ({ORDER_ITEMS_FACT}
), placed AS (
  SELECT order_id, min(order_purchase_timestamp) AS bought FROM f GROUP BY order_id
), spent AS (
  SELECT order_id, sum(COALESCE(price, 0.0) + COALESCE(freight_value, 0.0)) AS spend FROM i GROUP BY order_id
), bought AS (
  SELECT DISTINCT customer_unique_id, order_id, bought FROM f JOIN placed USING (order_id)
  WHERE bought IS NOT NULL AND customer_unique_id <> 'Unknown'
), persons AS (
  SELECT customer_unique_id, {_utc_date("max(bought)")} AS last_order, count(*) AS orders,
         round(sum(COALESCE(spend, 0.0)), 2) AS spend
  FROM bought LEFT JOIN spent USING (order_id) GROUP BY customer_unique_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM persons
"""

# Means of long columns: the last digits depend on the order in which rows are added up.
SHIPPING_LANES = f"""
WITH i AS ({ORDER_ITEMS_FACT}
), o AS (
  SELECT order_id, min(customer_id) AS customer_id,
         (epoch_us(max(order_delivered_customer_date)) - epoch_us(min(order_purchase_timestamp))) / 86400e6 AS days
  FROM orders_dataset GROUP BY order_id
), c AS (
  SELECT customer_id, customer_zip_code_prefix AS zip, customer_state AS state,
         row_number() OVER (PARTITION BY customer_id ORDER BY customer_zip_code_prefix NULLS LAST,
                                                              customer_state NULLS LAST) AS rn
  FROM ({STAGED_CUSTOMERS})
), s AS (
  SELECT seller_id, seller_zip_code_prefix AS zip, seller_state AS state,
         row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix NULLS LAST,
                                                            seller_state NULLS LAST) AS rn
  FROM ({STAGED_SELLERS})
), g AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM ({STAGED_GEOLOCATION}) WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1
)
SELECT COALESCE(s.state, 'Unknown') AS seller_state, COALESCE(c.state, 'Unknown') AS customer_state,
       count(*) AS lines,
       avg(2 * 6371 * asin(sqrt(power(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * power(sin((b.lng - a.lng) / 2), 2)))) AS distance_km,
       avg(freight_value) AS freight, avg(days) AS delivery_days
FROM i LEFT JOIN o USING (order_id)
LEFT JOIN c ON c.customer_id = o.customer_id AND c.rn = 1
LEFT JOIN s ON s.seller_id = i.seller_id AND s.rn = 1
LEFT JOIN g a ON a.zip = s.zip LEFT JOIN g b ON b.zip = c.zip
GROUP BY 1, 2
"""

REFERENCE_SQL.update(
    {
        "customer_address_history": CUSTOMER_ADDRESS_HISTORY,
        "customer_segments": CUSTOMER_SEGMENTS,
        "category_sales_monthly": CATEGORY_SALES_MONTHLY,
        "customer_cohorts": CUSTOMER_COHORTS,
        "seller_scorecard": SELLER_SCORECARD,
        "orders_status_history": ORDERS_STATUS_HISTORY,
        "staging_schema": STAGING_COLUMNS,
        "orphan_items": ORPHAN_ITEMS,
        "payments_understated": PAYMENTS_UNDERSTATED,
        "suite_mart": SUITE_MART,
        "run_checks": RUN_CHECKS,
        "refresh_daily": RUN_CHECKS,
        "check_not_null": CHECK_NOT_NULL,
        "build_mart": BUILD_MART,
        "mart_full_refresh": MART_FULL_REFRESH,
        "refresh_rerun_unchanged": REFRESH_RERUN_UNCHANGED,
        "ingest_all": INGEST_ALL,
    }
)
