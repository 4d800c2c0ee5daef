"""Fixed schemas of the staging layer and the star schema built from it.

Staging tables hold one typed copy of each source table of the marketplace.
Their column lists are fixed: a source column outside the list is dropped
at ingest and a missing one is an error. Zip prefixes, text in the sources,
are held as integers so the dimensions can default them to 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()
DATE = T.DateType()


@dataclass(frozen=True)
class StagingTable:
    """A source table and the typed staging table it is copied into."""

    source: str
    fields: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    description: str

    @property
    def name(self) -> str:
        return f"stg_{self.source}"

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.required) for c, t in self.fields]
        )


CUSTOMERS = StagingTable(
    "customers_dataset",
    (
        ("customer_id", STRING),
        ("customer_unique_id", STRING),
        ("customer_zip_code_prefix", LONG),
        ("customer_city", STRING),
        ("customer_state", STRING),
    ),
    ("customer_id",),
    "Customer accounts; several accounts may belong to one person",
)

GEOLOCATION = StagingTable(
    "geolocation_dataset",
    (
        ("geolocation_zip_code_prefix", LONG),
        ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE),
        ("geolocation_city", STRING),
        ("geolocation_state", STRING),
    ),
    ("geolocation_zip_code_prefix",),
    "Observed address points per zip prefix",
)

ORDERS = StagingTable(
    "orders_dataset",
    (
        ("order_id", STRING),
        ("customer_id", STRING),
        ("order_status", STRING),
        ("order_purchase_timestamp", TIMESTAMP),
        ("order_approved_at", TIMESTAMP),
        ("order_delivered_carrier_date", TIMESTAMP),
        ("order_delivered_customer_date", TIMESTAMP),
        ("order_estimated_delivery_date", TIMESTAMP),
    ),
    ("order_id", "customer_id"),
    "Order states with their milestone timestamps",
)

ORDER_ITEMS = StagingTable(
    "order_items_dataset",
    (
        ("order_id", STRING),
        ("order_item_id", LONG),
        ("product_id", STRING),
        ("seller_id", STRING),
        ("shipping_limit_date", TIMESTAMP),
        ("price", DOUBLE),
        ("freight_value", DOUBLE),
    ),
    ("order_id", "order_item_id", "product_id", "seller_id"),
    "Item lines of orders",
)

ORDER_PAYMENTS = StagingTable(
    "order_payments_dataset",
    (
        ("order_id", STRING),
        ("payment_sequential", LONG),
        ("payment_type", STRING),
        ("payment_installments", LONG),
        ("payment_value", DOUBLE),
    ),
    ("order_id",),
    "Payments of orders, several per order when paid in parts",
)

ORDER_REVIEWS = StagingTable(
    "order_reviews_dataset",
    (
        ("review_id", STRING),
        ("order_id", STRING),
        ("review_score", LONG),
        ("review_creation_date", TIMESTAMP),
        ("review_answer_timestamp", TIMESTAMP),
    ),
    ("review_id", "order_id"),
    "Review filings of orders, without comment text",
)

PRODUCTS = StagingTable(
    "products_dataset",
    (
        ("product_id", STRING),
        ("product_category_name", STRING),
        # "lenght" is the source spelling, kept in the published column names.
        ("product_name_lenght", LONG),
        ("product_description_lenght", LONG),
        ("product_photos_qty", LONG),
        ("product_weight_g", DOUBLE),
        ("product_length_cm", DOUBLE),
        ("product_height_cm", DOUBLE),
        ("product_width_cm", DOUBLE),
    ),
    ("product_id",),
    "Products with category, text lengths and sizes",
)

SELLERS = StagingTable(
    "sellers_dataset",
    (
        ("seller_id", STRING),
        ("seller_zip_code_prefix", LONG),
        ("seller_city", STRING),
        ("seller_state", STRING),
    ),
    ("seller_id",),
    "Sellers and their address",
)

CATEGORY_TRANSLATION = StagingTable(
    "product_category_name_translation_dataset",
    (
        ("product_category_name", STRING),
        ("product_category_name_english", STRING),
    ),
    ("product_category_name",),
    "Category names and their English names",
)

STAGING_TABLES: tuple[StagingTable, ...] = (
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
)

STAGING_BY_SOURCE = {t.source: t for t in STAGING_TABLES}

# Zip prefix columns: text in the sources, integers from staging on.
ZIP_COLUMNS = (
    "customer_zip_code_prefix",
    "geolocation_zip_code_prefix",
    "seller_zip_code_prefix",
)
