"""Deliveries: how far, how dear and how fast each lane is, and which orders may come late."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import MICROS_PER_DAY, UNKNOWN
from tidemart.operators.joins import lookup, skew_safe_lookup

EARTH_RADIUS_KM = 6371.0

# Days from purchase to estimate at which the effect of one more day may change.
PROMISE_KNOTS = (5, 10, 15, 20, 25, 30, 35, 40, 50, 60)


def _days(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))


def _homes(accounts: DataFrame, kind: str) -> DataFrame:
    """One zip prefix and state per customer or seller: the first by zip prefix, then state, NULL last."""
    zip_code, state = F.col(f"{kind}_zip_code_prefix"), F.col(f"{kind}_state")
    first = F.min(
        F.struct(zip_code.isNull().alias("a"), zip_code.alias("zip"), state.isNull().alias("b"), state.alias("state"))
    )
    return (
        accounts.groupBy(F.col(f"{kind}_id").alias(f"{kind}_key"))
        .agg(first.alias("home"))
        .select(f"{kind}_key", F.col("home.zip").alias(f"{kind}_zip"), F.col("home.state").alias(f"{kind}_state"))
    )


def _distance_km(lat_1: str, lng_1: str, lat_2: str, lng_2: str) -> Column:
    """Great-circle distance by the haversine formula; NULL if a place is unknown."""
    a, b = F.radians(lat_1), F.radians(lat_2)
    half_lat, half_lng = (b - a) / 2, (F.radians(lng_2) - F.radians(lng_1)) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lng), 2)
    # Rounding may lift h just above 1; NULL must stay NULL, which least() would skip.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def rated_lanes(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Item lines, mean distance, freight and delivery time from seller state to customer state.

    ``items`` is the item fact, the others are staged. A zip prefix lies at the
    mean of its points; a delivery lasts from the order's earliest purchase to
    its latest delivery. Each mean covers the lines for which it is known.
    """
    complete = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    places = (
        geolocation.where(complete)
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
        .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    )

    def placed(homes: DataFrame, kind: str) -> DataFrame:
        named = places.select(*[F.col(c).alias(f"{kind}_{c}") for c in places.columns])
        return lookup(homes, named, f"{kind}_zip").drop(f"{kind}_zip")

    of_order = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        _days(F.min("order_purchase_timestamp"), F.max("order_delivered_customer_date")).alias("days"),
    )
    to = skew_safe_lookup(of_order, placed(_homes(customers, "customer"), "customer"), "customer_id", "customer_key")
    lines = lookup(
        items.select("order_id", "seller_id", "freight_value").join(to, "order_id", "left"),
        placed(_homes(sellers, "seller"), "seller"),
        F.col("seller_id") == F.col("seller_key"),
    )
    return lines.groupBy(
        F.coalesce("seller_state", F.lit(UNKNOWN)).alias("seller_state"),
        F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(_distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")).alias("distance_km"),
        F.avg("freight_value").alias("freight"),
        F.avg("days").alias("delivery_days"),
    )


def promised_orders(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders with a purchase and an estimate, and what is known of them when they are placed.

    ``items`` is the item fact, the others are staged. ``delivered`` and ``late``
    are the outcome, NULL while an order is on its way.
    """
    purchase, estimate, delivery = (
        "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date",
    )
    of_order = (
        orders.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min(purchase).alias("purchased"),
            F.max(estimate).alias("estimated"),
            F.max(delivery).alias("delivered"),
        )
        .where("purchased IS NOT NULL AND estimated IS NOT NULL")
    )
    lines = (
        lookup(items, _homes(sellers, "seller"), F.col("seller_id") == F.col("seller_key"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.coalesce(F.nanvl("freight_value", F.lit(0.0)), F.lit(0.0))).alias("freight"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    known = skew_safe_lookup(of_order, _homes(customers, "customer"), "customer_id", "customer_key").join(
        lines, "order_id", "left"
    )
    return known.select(
        "order_id",
        "purchased",
        "delivered",
        (F.col("delivered") > F.col("estimated")).alias("late"),
        _days(F.col("purchased"), F.col("estimated")).alias("promised_days"),
        F.coalesce("items", F.lit(0)).cast("double").alias("items"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("seller_state", "customer_state")],
    )


def late_delivery_risks(promised: DataFrame, cut: datetime) -> DataFrame:
    """The chance that each order placed since ``cut`` arrives after its estimate.

    Learned by logistic regression from the orders of ``promised_orders`` placed
    and delivered before ``cut``. While those were all late or all in time,
    or there are none, every order gets the same risk: (late + 1) / (all + 2).
    """
    at = F.lit(cut)
    hinges = {f"after_{k}_days": F.greatest(F.col("promised_days") - k, F.lit(0.0)) for k in PROMISE_KNOTS}
    promised = promised.withColumns(hinges)
    rated = promised.where(F.col("purchased") >= at)
    past = promised.where((F.col("purchased") < at) & (F.col("delivered") < at)).withColumn(
        "label", F.col("late").cast("double")
    )
    past = past.persist()
    try:
        seen, late = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if late in (0, seen):
            return rated.select("order_id", F.lit((late + 1) / (seen + 2)).alias("risk"), "late")
        states = ["seller_state", "customer_state"]
        numbers, flags = [f"{s}_number" for s in states], [f"{s}_flags" for s in states]
        prepare = Pipeline(
            stages=[
                # A state that was never seen before gets a number of its own.
                StringIndexer(inputCols=states, outputCols=numbers, handleInvalid="keep"),
                OneHotEncoder(inputCols=numbers, outputCols=flags),
                VectorAssembler(inputCols=["promised_days", *hinges, "items", "freight", *flags], outputCol="features"),
            ]
        ).fit(past)
        model = LogisticRegression(regParam=0.001).fit(prepare.transform(past))
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    finally:
        past.unpersist()
    # The fitted model keeps a summary with the plan of its training rows, which cannot be
    # sent to executors; its weights are all that rating takes.
    terms = F.zip_with(vector_to_array("features"), F.lit(weights), lambda x, w: x * w)
    margin = F.aggregate(terms, F.lit(float(intercept)), lambda total, term: total + term)
    return prepare.transform(rated).select("order_id", (1 / (1 + F.exp(-margin))).alias("risk"), "late")
