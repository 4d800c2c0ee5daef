"""One-shot jobs over a folder of source tables.

Each job takes a Spark session and the folder holding the nine source tables
(one Parquet file each), works in a new, private pair of catalog databases,
and returns its result as a DataFrame. They are the entry points for running
one step of the pipeline by itself: copying a table, building a model for
the first time, reading a range from a partitioned fact, or a whole refresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans import models as M
from tidemart.plans import pipeline, quality
from tidemart.plans.build import MartBuilder, full_refresh, read_model
from tidemart.plans.customers import delivered_addresses, scored_persons, with_delivery
from tidemart.plans.deliveries import late_delivery_risks, promised_orders, rated_lanes
from tidemart.plans.reports import (
    category_lookup_misses as _category_lookup_misses,
)
from tidemart.plans.reports import (
    items_in_date_range,
    monthly_category_sales,
    order_states,
    orders_in_day_range,
    orphan_item_lines,
    payments_of_orders,
    purchase_cohorts,
    rated_sellers,
    split_payments,
)
from tidemart.sources.ingest import FileSource, create_staging, ingest_table, staging_schema_report
from tidemart.sources.ingest import ingest_all as _ingest_all
from tidemart.sources.warehouse import Warehouse

# Run timestamp used when a job is not given one.
DEFAULT_RUN_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)

# Source tables each model reads, directly or through the dimension it looks up.
MODEL_SOURCES = {
    "dim_customers": ["customers_dataset"],
    "dim_sellers": ["sellers_dataset"],
    "dim_geolocation": ["geolocation_dataset"],
    "dim_product_category_translation": ["product_category_name_translation_dataset"],
    "dim_products": ["products_dataset", "product_category_name_translation_dataset"],
    "orders_fact": ["orders_dataset", "customers_dataset"],
    "order_items_fact": ["order_items_dataset"],
    "order_payments_fact": ["order_payments_dataset"],
    "orders_reviews_fact": ["order_reviews_dataset"],
}
MODEL_DEPENDENCIES = {
    "dim_products": ["dim_product_category_translation"],
    "orders_fact": ["dim_customers"],
}


def _staged(spark: SparkSession, source_dir: str, sources: Sequence[str]) -> Warehouse:
    wh = Warehouse.fresh(spark).create()
    _ingest_all(wh, FileSource(source_dir), sources)
    return wh


def first_build(
    spark: SparkSession, source_dir: str, model: str, run_ts: datetime = DEFAULT_RUN_TS
) -> tuple[Warehouse, DataFrame]:
    """Stage what a model needs, build it (and the dimension it reads) once."""
    wh = _staged(spark, source_dir, MODEL_SOURCES[model])
    chain = [M.MODELS_BY_NAME[n] for n in MODEL_DEPENDENCIES.get(model, []) + [model]]
    MartBuilder(wh, run_ts).run(tuple(chain))
    return wh, read_model(wh, M.MODELS_BY_NAME[model])


def _copy(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    wh = Warehouse.fresh(spark).create()
    ingest_table(wh, FileSource(source_dir), source)
    return wh.staging(f"stg_{source}")


# --- ingest ----------------------------------------------------------------
def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: zip prefixes as integers, every row kept."""
    return _copy(spark, source_dir, "customers_dataset")


def ingest_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged address points: zip prefixes as integers, coordinates as doubles."""
    return _copy(spark, source_dir, "geolocation_dataset")


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with their five milestone timestamps."""
    return _copy(spark, source_dir, "orders_dataset")


def ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order item lines."""
    return _copy(spark, source_dir, "order_items_dataset")


def ingest_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order payments."""
    return _copy(spark, source_dir, "order_payments_dataset")


def ingest_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged review filings, without comment text."""
    return _copy(spark, source_dir, "order_reviews_dataset")


def ingest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products with counts and sizes."""
    return _copy(spark, source_dir, "products_dataset")


def ingest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sellers: zip prefixes as integers."""
    return _copy(spark, source_dir, "sellers_dataset")


def ingest_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged category name translations, repeats and padding kept."""
    return _copy(spark, source_dir, "product_category_name_translation_dataset")


def ingest_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy all nine source tables to staging; rows copied per table."""
    wh = Warehouse.fresh(spark).create()
    return _ingest_all(wh, FileSource(source_dir))


def staging_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the nine empty staging tables; one row per staging column."""
    wh = Warehouse.fresh(spark)
    create_staging(wh)
    return staging_schema_report(wh)


# --- first builds ----------------------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, first build."""
    return first_build(spark, source_dir, "dim_customers")[1]


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension, first build."""
    return first_build(spark, source_dir, "dim_sellers")[1]


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip-prefix dimension, first build."""
    return first_build(spark, source_dir, "dim_geolocation")[1]


def dim_product_category_translation(
    spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Category dimension, first build, stamped with ``run_ts``."""
    return first_build(spark, source_dir, "dim_product_category_translation", run_ts)[1]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension, first build, looking up the freshly built categories."""
    return first_build(spark, source_dir, "dim_products")[1]


def orders_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact, first build, looking up the freshly built customers."""
    return first_build(spark, source_dir, "orders_fact")[1]


def order_items_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item fact, first build."""
    return first_build(spark, source_dir, "order_items_fact")[1]


def order_payments_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact, first build."""
    return first_build(spark, source_dir, "order_payments_fact")[1]


def orders_reviews_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact, first build."""
    return first_build(spark, source_dir, "orders_reviews_fact")[1]


# --- reads of the partitioned and bucketed facts -----------------------------
def orders_fact_day_range(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 7),
) -> DataFrame:
    """Orders placed on the given UTC days, read from those day partitions only."""
    wh, _ = first_build(spark, source_dir, "orders_fact")
    return orders_in_day_range(wh, first_day, last_day)


def order_items_fact_date_range(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2025, 11, 20),
    last_day: date = date(2025, 11, 30),
) -> DataFrame:
    """Item lines with a shipping limit date in the range, read from those partitions only."""
    wh, _ = first_build(spark, source_dir, "order_items_fact")
    return items_in_date_range(wh, first_day, last_day)


def order_payments_fact_lookup(
    spark: SparkSession, source_dir: str, order_ids: Sequence[str | None]
) -> DataFrame:
    """Stored payments of the given orders, read from the buckets that can hold them."""
    wh, _ = first_build(spark, source_dir, "order_payments_fact")
    return payments_of_orders(wh, order_ids)


def category_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category names that found no category id, with their product rows."""
    wh, _ = first_build(spark, source_dir, "dim_products")
    return _category_lookup_misses(read_model(wh, M.DIM_PRODUCTS))


def orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines whose order, product or seller is missing from the freshly built mart."""
    wh = _built(spark, source_dir)
    return orphan_item_lines(
        read_model(wh, M.ORDER_ITEMS_FACT),
        read_model(wh, M.ORDERS_FACT),
        read_model(wh, M.DIM_PRODUCTS),
        read_model(wh, M.DIM_SELLERS),
    )


def payments_understated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid in several parts, with the total paid and the single payment kept."""
    wh, facts = first_build(spark, source_dir, "order_payments_fact")
    return split_payments(wh.staging("stg_order_payments_dataset"), facts)


def _with_models(spark: SparkSession, source_dir: str, sources: Sequence[str], *models: M.Model) -> Warehouse:
    wh = _staged(spark, source_dir, sources)
    MartBuilder(wh, DEFAULT_RUN_TS).run(models)
    return wh


def category_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, item lines, revenue and freight per month and product category."""
    sources = [
        "orders_dataset", "order_items_dataset", "products_dataset", "product_category_name_translation_dataset",
    ]
    wh = _with_models(spark, source_dir, sources, M.ORDER_ITEMS_FACT, M.DIM_PRODUCT_CATEGORY_TRANSLATION)
    return monthly_category_sales(
        read_model(wh, M.ORDER_ITEMS_FACT),
        wh.staging("stg_orders_dataset"),
        wh.staging("stg_products_dataset"),
        read_model(wh, M.DIM_PRODUCT_CATEGORY_TRANSLATION),
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons who buy again, by month of their first purchase and months since."""
    return purchase_cohorts(first_build(spark, source_dir, "orders_fact")[1])


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, deliveries, late deliveries and mean review score of each seller."""
    sources = ["orders_dataset", "order_items_dataset", "order_reviews_dataset"]
    wh = _with_models(spark, source_dir, sources, M.ORDER_ITEMS_FACT, M.ORDERS_REVIEWS_FACT)
    return rated_sellers(
        read_model(wh, M.ORDER_ITEMS_FACT),
        wh.staging("stg_orders_dataset"),
        read_model(wh, M.ORDERS_REVIEWS_FACT),
    )


def orders_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state an order went through, of which the order fact keeps only some."""
    return order_states(_copy(spark, source_dir, "orders_dataset"))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address of each customer account, after the first delivery and the next day's."""
    files = FileSource(source_dir)
    next_day = Warehouse.fresh(spark).create()
    ingest_table(next_day, lambda s, _: files(s, "customers_next_dataset"), "customers_dataset")
    first = delivered_addresses(_copy(spark, source_dir, "customers_dataset"), DEFAULT_RUN_TS)
    return with_delivery(first, next_day.staging("stg_customers_dataset"), DEFAULT_RUN_TS + timedelta(days=1))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person scored by how recently, how often and for how much they bought."""
    sources = ["orders_dataset", "customers_dataset", "order_items_dataset"]
    wh = _with_models(spark, source_dir, sources, M.DIM_CUSTOMERS, M.ORDERS_FACT)
    items = M.build_order_items_fact(wh.staging("stg_order_items_dataset"))
    return scored_persons(read_model(wh, M.ORDERS_FACT), items)


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines, distance, freight and delivery time from seller state to customer state."""
    others = ["orders_dataset", "customers_dataset", "sellers_dataset", "geolocation_dataset"]
    wh = _staged(spark, source_dir, ["order_items_dataset", *others])
    items = M.build_order_items_fact(wh.staging("stg_order_items_dataset"))
    return rated_lanes(items, *[wh.staging(f"stg_{t}") for t in others])


def late_delivery_risk(
    spark: SparkSession, source_dir: str, cut: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """How likely each order placed since ``cut`` is to come late, learned from those before."""
    wh = _staged(spark, source_dir, ["orders_dataset", "order_items_dataset", "customers_dataset", "sellers_dataset"])
    promised = promised_orders(
        wh.staging("stg_orders_dataset"),
        M.build_order_items_fact(wh.staging("stg_order_items_dataset")),
        wh.staging("stg_customers_dataset"),
        wh.staging("stg_sellers_dataset"),
    )
    return late_delivery_risks(promised, cut)


# --- whole pipeline -----------------------------------------------------------
def _built(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> Warehouse:
    wh = Warehouse.fresh(spark).create()
    _ingest_all(wh, FileSource(source_dir))
    MartBuilder(wh, run_ts).run()
    return wh


def build_mart(
    spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Stage the sources and build the nine mart tables; rows written per table."""
    wh = Warehouse.fresh(spark).create()
    _ingest_all(wh, FileSource(source_dir))
    return MartBuilder(wh, run_ts).run()


def mart_full_refresh(
    spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Rebuild every mart table from scratch over current staging; rows per table."""
    wh = _built(spark, source_dir, datetime(2026, 12, 31, tzinfo=timezone.utc))
    return full_refresh(wh, run_ts)


def refresh_daily(
    spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Ingest, build and check; the 84-row check report."""
    wh = Warehouse.fresh(spark).create()
    return pipeline.refresh(wh, FileSource(source_dir), run_ts)


def refresh_rerun_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh twice on unchanged sources; per mart table, whether it changed."""
    wh = Warehouse.fresh(spark).create()
    source = FileSource(source_dir)
    pipeline.refresh(wh, source, datetime(2027, 1, 1, tzinfo=timezone.utc))
    snapshot = pipeline.snapshot_mart(wh, "first-run")
    pipeline.refresh(wh, source, datetime(2027, 1, 2, tzinfo=timezone.utc))
    return pipeline.compare_with_snapshot(wh, snapshot)


def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 84 checks over freshly staged and built tables."""
    return pipeline.run_checks(_built(spark, source_dir))


def suite_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 42 staging checks."""
    wh = Warehouse.fresh(spark).create()
    _ingest_all(wh, FileSource(source_dir))
    return pipeline.suite_staging(wh)


def suite_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 42 mart checks and assertions."""
    return pipeline.suite_mart(_built(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL rows per declared not-null check (64 rows)."""
    wh = _built(spark, source_dir)
    staging = quality.not_null_counts(spark, pipeline.staging_reader(wh), quality.STAGING_SUITE)
    mart = quality.not_null_counts(spark, pipeline.mart_reader(wh), quality.MART_SUITE)
    return staging.unionByName(mart)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value breaking a declared uniqueness check, with its row count."""
    wh = _built(spark, source_dir)
    staging = quality.unique_violations(pipeline.staging_reader(wh), quality.STAGING_SUITE)
    mart = quality.unique_violations(pipeline.mart_reader(wh), quality.MART_SUITE)
    return staging.unionByName(mart)


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged value outside a declared range, one row per failing row."""
    wh = Warehouse.fresh(spark).create()
    _ingest_all(
        wh,
        FileSource(source_dir),
        ["order_items_dataset", "order_payments_dataset", "order_reviews_dataset", "products_dataset"],
    )
    return quality.range_violations(pipeline.staging_reader(wh), quality.STAGING_SUITE)


def check_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids (NULL as one value) in more than one order-fact row, with counts."""
    _, orders = first_build(spark, source_dir, "orders_fact")
    return quality.duplicate_keys(orders, "order_id").select(
        "order_id", F.col("cnt").cast("long").alias("cnt")
    )


def check_missing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-fact rows whose customer is NOT IN the customer dimension."""
    wh, orders = first_build(spark, source_dir, "orders_fact")
    return quality.missing_customers(orders, read_model(wh, M.DIM_CUSTOMERS))
