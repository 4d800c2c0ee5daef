"""The five dimensions and four facts of the star schema, as DataFrame functions.

Each ``build_*`` function takes staged tables (and, where a model looks
something up, the dimension it reads) and returns the model's full result
over them. How a result is merged into an existing table (insert new keys,
insert new names, or load rows after a high-water mark and upsert them) is
the model's ``rule``, applied by :mod:`tidemart.plans.build`.

Ranking always reads the raw column, before any NULL is replaced: a NULL
latitude is the lowest, a NULL timestamp the earliest, a NULL payment value
the smallest. Defaults are applied to the kept row afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.columns import UNKNOWN, normalize_text, utc_date, with_defaults
from tidemart.functions.fingerprint import farm_fingerprint
from tidemart.operators.dedup import keep_first
from tidemart.operators.joins import lookup, skew_safe_lookup

# Categories that are always present in the category dimension, with the
# English names they are given; products carry them although the source
# translation table does not list them.
EXTRA_CATEGORIES = (
    ("pc_gamer", "PC Gamer"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "Kitchen Food Processors"),
)

MISSING_CATEGORY_ID = -1

NEW_KEYS = "new_keys"  # insert rows whose key is NOT IN the stored keys
NEW_NAMES = "new_names"  # insert rows whose name equals no stored name
HIGH_WATER = "high_water"  # load rows after the stored maximum, upsert on key


@dataclass(frozen=True)
class Layout:
    """Physical layout of a mart table.

    ``partition`` names the partition column; ``partition_expr`` derives it
    when it is not one of the model's columns (a helper column that readers
    drop). ``buckets`` is (count, column). ``cluster_by`` columns are sorted
    within files so Parquet min/max statistics skip row groups.
    """

    partition: str | None = None
    partition_expr: Callable[[], Column] | None = None
    buckets: tuple[int, str] | None = None
    cluster_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Model:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    rule: str
    high_water: str | None = None
    layout: Layout = field(default_factory=Layout)


def build_dim_customers(customers: DataFrame) -> DataFrame:
    """Every staged customer row; NULL zip becomes 0, NULL city and state 'Unknown'."""
    out = customers.select(*DIM_CUSTOMERS.columns)
    return with_defaults(
        out, {"customer_zip_code_prefix": 0, "customer_city": UNKNOWN, "customer_state": UNKNOWN}
    )


def build_dim_sellers(sellers: DataFrame) -> DataFrame:
    """Every staged seller row; NULL zip becomes 0, NULL city and state 'Unknown'."""
    out = sellers.select(*DIM_SELLERS.columns)
    return with_defaults(
        out, {"seller_zip_code_prefix": 0, "seller_city": UNKNOWN, "seller_state": UNKNOWN}
    )


def build_dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: the lowest raw latitude (NULL lowest), then defaults."""
    kept = keep_first(
        geolocation.select(*DIM_GEOLOCATION.columns),
        ["geolocation_zip_code_prefix"],
        [F.asc_nulls_first("geolocation_lat")],
    )
    return with_defaults(
        kept,
        {
            "geolocation_lat": 0.0,
            "geolocation_lng": 0.0,
            "geolocation_city": UNKNOWN,
            "geolocation_state": UNKNOWN,
        },
    )


def build_dim_product_category_translation(
    spark: SparkSession, translations: DataFrame, run_ts: datetime
) -> DataFrame:
    """One row per normalized category name, plus the extra categories, keyed by fingerprint.

    Per normalized name the row whose raw English name sorts first (by code
    point, NULL first) is kept; its English name is normalized too, or
    'Unknown'. The extra categories are added even if a name already exists.
    """
    named = translations.select(
        normalize_text("product_category_name").alias("product_category_name"),
        F.col("product_category_name_english").alias("__english"),
        F.col("product_category_name").alias("__raw_name"),
    )
    kept = keep_first(
        named,
        ["product_category_name"],
        [F.asc_nulls_first("__english")],
        tie_break=["__raw_name"],
    ).select(
        "product_category_name",
        F.coalesce(normalize_text("__english"), F.lit(UNKNOWN)).alias(
            "product_category_name_translated"
        ),
    )
    extra = spark.createDataFrame(
        list(EXTRA_CATEGORIES),
        "product_category_name string, product_category_name_translated string",
    )
    names = kept.unionByName(extra)
    return names.select(
        farm_fingerprint("product_category_name").alias("product_category_id"),
        "product_category_name",
        "product_category_name_translated",
        F.lit(run_ts).cast("timestamp").alias("processed_at"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with the id of every category whose normalized name equals theirs, else -1.

    The category dimension has a fixed, small domain; the lookup broadcasts
    it after checking its size, so a popular category never concentrates
    products in one shuffle partition.
    """
    cats = categories.where(F.col("product_category_name").isNotNull()).select(
        F.col("product_category_name").alias("__cat_norm"),
        F.col("product_category_id").alias("__cat_id"),
    )
    prods = products.withColumn("__norm", normalize_text("product_category_name"))
    joined = lookup(prods, cats, F.col("__norm") == F.col("__cat_norm"))
    out = joined.select(
        "product_id",
        F.coalesce(F.col("__cat_id"), F.lit(MISSING_CATEGORY_ID).cast("long")).alias(
            "product_category_id"
        ),
        *DIM_PRODUCTS.columns[2:],
    )
    return with_defaults(
        out,
        {
            "product_category_name": UNKNOWN,
            "product_name_lenght": 0,
            "product_description_lenght": 0,
            "product_photos_qty": 0,
            "product_weight_g": 0.0,
            "product_length_cm": 0.0,
            "product_height_cm": 0.0,
            "product_width_cm": 0.0,
        },
    )


def build_orders_fact(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every staged order with the person id of each customer row of equal id, else 'Unknown'.

    Both sides grow with the data, so this is a shuffle join, except for
    customers holding a large share of the orders: their orders are joined
    by broadcasting their few customer rows, so no task gets all of them.
    """
    cust = customers.select(
        F.col("customer_id").alias("__cust_id"), F.col("customer_unique_id").alias("__unique")
    )
    joined = skew_safe_lookup(orders, cust, "customer_id", "__cust_id")
    return joined.select(
        "order_id",
        "customer_id",
        F.coalesce(F.col("__unique"), F.lit(UNKNOWN)).alias("customer_unique_id"),
        *ORDERS_FACT.columns[3:],
    )


def build_order_items_fact(items: DataFrame) -> DataFrame:
    """Per (order, item number) the row with the latest raw shipping limit, cut to a UTC date."""
    kept = keep_first(
        items.select(*ORDER_ITEMS_FACT.columns),
        ["order_id", "order_item_id"],
        [F.desc_nulls_last("shipping_limit_date")],
    )
    return kept.withColumn("shipping_limit_date", utc_date("shipping_limit_date"))


def build_order_payments_fact(payments: DataFrame) -> DataFrame:
    """Per order only the largest payment (NULL smallest); other payments are dropped."""
    return keep_first(
        payments.select(*ORDER_PAYMENTS_FACT.columns),
        ["order_id"],
        [F.desc_nulls_last("payment_value")],
    )


def build_orders_reviews_fact(reviews: DataFrame) -> DataFrame:
    """Per review id the latest filing (NULL earliest), creation time cut to a UTC date."""
    kept = keep_first(
        reviews.select(*ORDERS_REVIEWS_FACT.columns),
        ["review_id"],
        [F.desc_nulls_last("review_creation_date")],
    )
    return kept.withColumn("review_creation_date", utc_date("review_creation_date"))


DIM_CUSTOMERS = Model(
    "dim_customers",
    (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    ("customer_id",),
    NEW_KEYS,
    # Updates and the order lookup find customers by id, without a shuffle of this table.
    layout=Layout(buckets=(8, "customer_id"), cluster_by=("customer_id",)),
)
DIM_SELLERS = Model(
    "dim_sellers",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ("seller_id",),
    NEW_KEYS,
)
DIM_GEOLOCATION = Model(
    "dim_geolocation",
    (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    ("geolocation_zip_code_prefix",),
    NEW_KEYS,
)
DIM_PRODUCT_CATEGORY_TRANSLATION = Model(
    "dim_product_category_translation",
    (
        "product_category_id",
        "product_category_name",
        "product_category_name_translated",
        "processed_at",
    ),
    ("product_category_name",),
    NEW_NAMES,
    layout=Layout(cluster_by=("product_category_name",)),
)
DIM_PRODUCTS = Model(
    "dim_products",
    (
        "product_id",
        "product_category_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    ("product_id",),
    NEW_KEYS,
    layout=Layout(cluster_by=("product_id",)),
)
ORDERS_FACT = Model(
    "orders_fact",
    (
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    ("order_id",),
    HIGH_WATER,
    high_water="order_purchase_timestamp",
    layout=Layout(
        partition="order_purchase_day",
        partition_expr=lambda: utc_date("order_purchase_timestamp"),
    ),
)
ORDER_ITEMS_FACT = Model(
    "order_items_fact",
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    ("order_id", "order_item_id"),
    HIGH_WATER,
    high_water="shipping_limit_date",
    layout=Layout(
        partition="shipping_limit_date", cluster_by=("order_id", "product_id", "seller_id")
    ),
)
ORDER_PAYMENTS_FACT = Model(
    "order_payments_fact",
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    ("order_id",),
    NEW_KEYS,
    layout=Layout(buckets=(16, "order_id"), cluster_by=("payment_type",)),
)
ORDERS_REVIEWS_FACT = Model(
    "orders_reviews_fact",
    ("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"),
    ("review_id",),
    NEW_KEYS,
    layout=Layout(partition="review_creation_date", cluster_by=("order_id",)),
)

# Build order: categories before products, customers before orders.
MODELS: tuple[Model, ...] = (
    DIM_CUSTOMERS,
    DIM_SELLERS,
    DIM_GEOLOCATION,
    DIM_PRODUCT_CATEGORY_TRANSLATION,
    DIM_PRODUCTS,
    ORDERS_FACT,
    ORDER_ITEMS_FACT,
    ORDER_PAYMENTS_FACT,
    ORDERS_REVIEWS_FACT,
)
MODELS_BY_NAME = {m.name: m for m in MODELS}
