"""Reads and reports over the mart that use its physical layout.

* day and date ranges read only the matching partitions of the order and
  item facts (the filter is on the partition column, so the scan lists only
  those folders);
* order lookups read only the payment-fact buckets that can hold the ids;
* lookup misses and late rows make visible what the models drop or default.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.plans import models as M
from tidemart.functions.columns import UNKNOWN, normalize_text, utc_date
from tidemart.operators.joins import lookup
from tidemart.plans.build import BuildLog, mark_literal, read_model, run_id_of
from tidemart.plans.customers import placed_orders
from tidemart.sources.warehouse import Warehouse


def orders_in_day_range(wh: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Order-fact rows purchased on UTC days ``first_day``..``last_day`` inclusive."""
    part = M.ORDERS_FACT.layout.partition
    stored = wh.mart(M.ORDERS_FACT.name)
    hit = stored.where(F.col(part).between(F.lit(first_day), F.lit(last_day)))
    return hit.select(*M.ORDERS_FACT.columns)


def items_in_date_range(wh: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Item-fact rows with a shipping limit date in ``first_day``..``last_day`` inclusive."""
    stored = wh.mart(M.ORDER_ITEMS_FACT.name)
    hit = stored.where(
        F.col("shipping_limit_date").between(F.lit(first_day), F.lit(last_day))
    )
    return hit.select(*M.ORDER_ITEMS_FACT.columns)


def payments_of_orders(wh: Warehouse, order_ids: Sequence[str | None]) -> DataFrame:
    """Stored payment rows whose order id equals one of ``order_ids`` exactly.

    The filter is on the bucket column, so the scan reads only the buckets
    the ids hash to. NULL ids match nothing. Spark drops the bucketed scan
    of a plan that has no join or aggregation on the bucket column, and with
    it the bucket pruning, unless ``autoBucketedScan`` is off. The lookup
    reads through a session of its own with that setting, so that other scans
    of the table keep theirs.
    """
    lookups = wh.spark.newSession()
    lookups.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    ids = sorted({i for i in order_ids if i is not None})
    stored = lookups.table(wh.mart_name(M.ORDER_PAYMENTS_FACT.name))
    return stored.where(F.col("order_id").isin(ids)).select(*M.ORDER_PAYMENTS_FACT.columns)


def category_lookup_misses(products: DataFrame) -> DataFrame:
    """Raw category names of products that found no category id, with row counts."""
    missed = products.where(F.col("product_category_id") == M.MISSING_CATEGORY_ID)
    return missed.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))


def late_orders(wh: Warehouse, run_ts) -> DataFrame:
    """Staged orders a run did not load because they were not after the stored mark.

    One row per staged order row whose purchase time is NULL or at or before
    the mark the run used, and whose order id is absent from the order fact:
    ``order_id``, ``order_purchase_timestamp`` and ``high_water`` (the mark).
    """
    entry = BuildLog(wh).latest(M.ORDERS_FACT.name, run_id_of(run_ts))
    if entry is None or "mark" not in entry.detail:
        raise ValueError("the run did not update the order fact incrementally")
    high_water = mark_literal(entry.detail["mark"], T.TimestampType())
    staged = wh.staging("stg_orders_dataset")
    ts = F.col("order_purchase_timestamp")
    skipped = staged.where(ts.isNull() | (high_water.isNull()) | (ts <= high_water))
    stored_ids = read_model(wh, M.ORDERS_FACT).select("order_id").distinct()
    return skipped.join(stored_ids, "order_id", "left_anti").select(
        "order_id", "order_purchase_timestamp", high_water.alias("high_water")
    )


def late_items(wh: Warehouse, run_ts) -> DataFrame:
    """Staged item lines a run did not load because their date was not after the stored mark.

    One row per staged line whose UTC shipping date is NULL or at or before
    the date mark the run used, and whose (order, item number) is absent
    from the item fact: ``order_id``, ``order_item_id``,
    ``shipping_limit_date`` (the date) and ``high_water`` (the mark).
    """
    entry = BuildLog(wh).latest(M.ORDER_ITEMS_FACT.name, run_id_of(run_ts))
    if entry is None or "mark" not in entry.detail:
        raise ValueError("the run did not update the item fact incrementally")
    high_water = mark_literal(entry.detail["mark"], T.DateType())
    day = utc_date("shipping_limit_date")
    staged = wh.staging("stg_order_items_dataset")
    skipped = staged.where(day.isNull() | high_water.isNull() | (day <= high_water))
    key = ["order_id", "order_item_id"]
    stored = read_model(wh, M.ORDER_ITEMS_FACT).select(*key).distinct()
    return skipped.join(stored, key, "left_anti").select(
        *key, day.alias("shipping_limit_date"), high_water.alias("high_water")
    )


def orphan_item_lines(items: DataFrame, orders: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """Item lines whose order, product or seller has no row in the mart.

    One row per item line and missing reference: ``order_id``,
    ``order_item_id``, ``reference`` ('order', 'product' or 'seller') and
    ``missing_id``. Each check is an anti join against the distinct ids of
    the dimension or fact (pre-aggregated before the shuffle).
    """
    parts = []
    for reference, column, other in (
        ("order", "order_id", orders),
        ("product", "product_id", products),
        ("seller", "seller_id", sellers),
    ):
        ids = other.select(column).where(F.col(column).isNotNull()).distinct()
        missing = items.join(ids, column, "left_anti")
        parts.append(
            missing.select(
                "order_id",
                "order_item_id",
                F.lit(reference).alias("reference"),
                F.col(column).alias("missing_id"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def split_payments(payments: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Orders paid in several parts: the total paid and the one payment the fact keeps.

    ``order_id``, ``payments`` (different rows staged), ``total_paid`` (sum of the
    non-NULL values), ``kept_value`` (the fact's value) and ``understated_by``
    (total minus kept). The payment fact keeps only the largest payment of
    an order, so sums over it miss the rest.
    """
    per_order = (
        # A repeated row is the same payment once more, not another part.
        payments.distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_paid"))
        .where(F.col("payments") > 1)
    )
    kept = payment_fact.select("order_id", F.col("payment_value").alias("kept_value"))
    return per_order.join(kept, "order_id", "left").select(
        "order_id",
        "payments",
        "total_paid",
        "kept_value",
        (F.col("total_paid") - F.coalesce(F.col("kept_value"), F.lit(0.0))).alias("understated_by"),
    )


def monthly_category_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Orders, item lines, revenue and freight per UTC month of purchase and product category.

    ``items`` and ``categories`` are the item fact and the category dimension;
    ``orders`` and ``products`` are staged. An order counts in the month of its
    earliest purchase time, NULL if it has none, whatever its status. Of
    several categories of a product the first by name counts; lines without
    one, and categories without an English name, are 'Unknown'. NULL amounts
    count as 0.
    """
    placed = orders.groupBy("order_id").agg(
        F.trunc(utc_date(F.min("order_purchase_timestamp")), "month").alias("month")
    )
    of_product = products.groupBy("product_id").agg(
        F.min(normalize_text("product_category_name")).alias("category")
    )
    english = categories.groupBy(F.col("product_category_name").alias("category")).agg(
        F.min("product_category_name_translated").alias("category_english")
    )
    # Added up per order first, so that counting different orders needs no second pass.
    sales = (
        lookup(items.join(placed, "order_id", "left"), of_product, "product_id")
        .withColumn("category", F.coalesce("category", F.lit(UNKNOWN)))
        .groupBy("month", "category", "order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"),
            F.sum(F.coalesce("freight_value", F.lit(0.0))).alias("freight"),
        )
        .groupBy("month", "category")
        .agg(
            F.count("order_id").alias("orders"),
            *[F.sum(c).alias(c) for c in ("items", "revenue", "freight")],
        )
    )
    return lookup(sales, english, "category").select(
        "month",
        "category",
        F.coalesce("category_english", F.lit(UNKNOWN)).alias("category_english"),
        "orders",
        "items",
        "revenue",
        "freight",
    )


def purchase_cohorts(orders: DataFrame) -> DataFrame:
    """How many persons buy again, by month of first purchase and months since.

    ``orders`` is the order fact. A person may have several customer accounts;
    orders of unknown persons or without a purchase time are left out, and an
    order counts in the UTC month of its earliest purchase time.
    """
    months = placed_orders(orders).select(
        "customer_unique_id", F.trunc(utc_date("placed"), "month").alias("month")
    ).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return (
        months.withColumn("cohort_month", first)
        .withColumn("months_later", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_later")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def rated_sellers(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, item lines, revenue, deliveries, late deliveries and mean review score.

    ``items`` and ``reviews`` are the facts, ``orders`` is staged. A delivery is
    late if it comes after the order's estimate, both taken as the latest known.
    Each review counts once per order and seller, if its score is from 1 to 5.
    """
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    of_order = orders.groupBy("order_id").agg(
        F.max(delivered).alias("delivered"), F.max(estimated).alias("estimated")
    )
    scores = (
        reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score"), F.count(F.lit(1)).alias("reviews"))
    )
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue")
    )
    return (
        per_order.join(of_order, "order_id", "left")
        .join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("items").alias("items"),
            F.sum("revenue").alias("revenue"),
            F.count("delivered").alias("delivered_orders"),
            F.count_if(F.col("delivered") > F.col("estimated")).alias("late_orders"),
            (F.sum("score") / F.sum("reviews")).alias("avg_score"),
        )
    )


def order_states(orders: DataFrame) -> DataFrame:
    """Every state the staged rows show an order in, numbered in the order of time.

    A state is a status with the milestones reached. States follow one another
    by their latest milestone; repeated rows are one state.
    """
    milestones = [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    states = orders.select("order_id", "order_status", *milestones).distinct()
    reached = states.withColumn("reached_at", F.greatest(*milestones))
    order = [F.asc_nulls_first(c) for c in ("reached_at", *reversed(milestones), "order_status")]
    step = F.row_number().over(Window.partitionBy("order_id").orderBy(*order))
    return reached.select("order_id", step.alias("step"), "order_status", "reached_at", *milestones)
