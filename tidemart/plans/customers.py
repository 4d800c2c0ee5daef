"""Customers over time: the addresses an account has had, and how much persons buy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import UNKNOWN, utc_date
from tidemart.operators.scores import score, score_floors
from tidemart.plans.models import build_dim_customers

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def delivered_addresses(customers: DataFrame, delivered_at: datetime) -> DataFrame:
    """One address per customer account of a delivery, in the form of an address history.

    Addresses are cleaned as in the customer dimension. Of several, the one
    that sorts first by zip prefix, city and state counts.
    """
    first = F.min(F.struct(*ADDRESS)).alias("address")
    return (
        build_dim_customers(customers)
        .groupBy("customer_id")
        .agg(first)
        .select(
            "customer_id",
            "address.*",
            F.lit(delivered_at).cast("timestamp").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )
    )


def with_delivery(history: DataFrame, customers: DataFrame, delivered_at: datetime) -> DataFrame:
    """An address history continued by a later delivery of staged customers.

    Where an account has a new address, its current version ends at
    ``delivered_at`` and another begins. Accounts that the delivery leaves out,
    or that kept their address, stay as they are, so applying a delivery twice
    changes nothing.
    """
    of_account = Window.partitionBy("customer_id").orderBy("valid_from")
    address = F.struct(*ADDRESS)
    known = history.unionByName(delivered_addresses(customers, delivered_at))
    moved = known.withColumn("moved", ~address.eqNullSafe(F.lag(address).over(of_account))).where("moved")
    return moved.select("customer_id", *ADDRESS, "valid_from", F.lead("valid_from").over(of_account).alias("valid_to"))


def placed_orders(orders: DataFrame) -> DataFrame:
    """Each order of the order fact with the persons it names and the time it was placed.

    That is the earliest purchase time among all its rows. Unknown persons and
    orders without a purchase time are left out.
    """
    return (
        orders.groupBy("order_id", "customer_unique_id")
        .agg(F.min("order_purchase_timestamp").alias("own"))
        .withColumn("placed", F.min("own").over(Window.partitionBy("order_id")))
        .where(F.col("placed").isNotNull() & (F.col("customer_unique_id") != UNKNOWN))
        .select("order_id", "customer_unique_id", "placed")
    )


def scored_persons(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: last order, orders and spend, each with a score from 1 to 5 by rank.

    ``orders`` and ``items`` are the facts. Spend is price and freight of all
    lines, NULL as 0, in whole cents. Equal values get equal scores.
    """
    amount = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    spent = items.groupBy("order_id").agg(F.sum(amount).alias("spend"))
    cents = F.round(F.sum(F.coalesce("spend", F.lit(0.0))) * 100).cast("long")
    persons = (
        placed_orders(orders)
        .join(spent, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(utc_date(F.max("placed")).alias("last_order"), F.count(F.lit(1)).alias("orders"), cents.alias("cents"))
    )
    measures = {
        "recency_score": F.unix_date("last_order"),
        "frequency_score": F.col("orders"),
        "spend_score": F.col("cents"),
    }
    floors = score_floors(persons, measures)
    return persons.select(
        "customer_unique_id",
        "last_order",
        "orders",
        (F.col("cents") / 100).alias("spend"),
        *[score(value, floors[name]).alias(name) for name, value in measures.items()],
    )
