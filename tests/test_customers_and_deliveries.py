"""Address histories, rank scores, shipping lanes, delivery risks and mart drift."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tidemart.operators.scores import score, score_floors
from tidemart.plans import jobs
from tidemart.plans import models as M
from tidemart.plans.customers import delivered_addresses, with_delivery
from tidemart.plans.deliveries import late_delivery_risks
from tidemart.plans.drift import table_drift
from tidemart.plans.reference_sql import SHIPPING_LANES

CUSTOMERS = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix long, "
    "customer_city string, customer_state string"
)
PROMISED = (
    "order_id string, purchased timestamp, delivered timestamp, late boolean, promised_days double, "
    "items double, freight double, seller_state string, customer_state string"
)


def day(n: int) -> datetime:
    return datetime(2027, 1, n, tzinfo=timezone.utc)


def test_history_follows_moves_back_and_forth(spark):
    def delivery(*rows):
        return spark.createDataFrame([(i, None, z, "x", None) for i, z in rows], CUSTOMERS)

    history = delivered_addresses(delivery(("a", 1), ("b", 2), ("b", 1), ("b", 2)), day(1))
    history = with_delivery(history, delivery(("a", 5), ("c", None)), day(2))
    history = with_delivery(history, delivery(("a", 1), ("b", 1)), day(3))
    again = with_delivery(history, delivery(("a", 1), ("b", 1)), day(3))
    for df in (history, again):
        found = df.select(
            "customer_id", "customer_zip_code_prefix", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")
        )
        assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == [
            ("a", 1, 1, 2), ("a", 5, 2, 3), ("a", 1, 3, None), ("b", 1, 1, None), ("c", 0, 2, None),
        ]


@pytest.mark.parametrize("levels", [1, 5, 7])
def test_scores_equal_those_by_plain_rank(spark, levels):
    values = [0, 0, -7, 12, 999, 1000, 1001, -1234, -1239, -123456, 10**12, 10**12 + 1, 55, 55, 55, 55, 123456, 123499]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    floors = score_floors(df, {"v": F.col("v"), "constant": F.lit(3)}, levels)
    assert floors["constant"] == {1: 3}
    for v, s in df.select("v", score(F.col("v"), floors["v"])).collect():
        assert s == 1 + levels * sum(other < v for other in values) // len(values)


def test_no_rows_have_no_scores(spark):
    empty = spark.createDataFrame([], "v long")
    assert score_floors(empty, {"v": F.col("v")}) == {"v": {}}
    assert empty.select(score(F.col("v"), {})).count() == 0


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_lanes_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.shipping_lanes(spark, tables).collect()}
    expected = {(r[0], r[1]): r[2:] for r in duckdb_over(tables).execute(SHIPPING_LANES).fetchall()}
    assert found.keys() == expected.keys()
    for lane, row in expected.items():
        assert all(a is b or a == pytest.approx(b, rel=1e-9, abs=1e-9) for a, b in zip(found[lane], row)), lane


def test_risks_beat_the_share_of_late_orders(spark, sf_medium):
    rated = jobs.late_delivery_risk(spark, sf_medium).toPandas()
    assert rated["order_id"].is_unique and rated["risk"].between(0, 1).all()
    orders = duckdb_over(sf_medium).execute("""
        WITH o AS (
          SELECT order_id, min(order_purchase_timestamp) AS p, max(order_estimated_delivery_date) AS e,
                 max(order_delivered_customer_date) AS d
          FROM orders_dataset GROUP BY order_id)
        SELECT order_id, p >= '2026-01-01 00:00:00+00' AS rated, d > e AS late,
               d < '2026-01-01 00:00:00+00' AS known
        FROM o WHERE p IS NOT NULL AND e IS NOT NULL""").df()
    assert set(rated["order_id"]) == set(orders.loc[orders["rated"], "order_id"])
    past = orders[~orders["rated"] & orders["known"].fillna(False).astype(bool)]
    share = past["late"].astype(float).mean()
    seen = rated[rated["late"].notna()]
    late = seen["late"].astype(float)
    assert ((seen["risk"] - late) ** 2).mean() <= 0.75 * ((share - late) ** 2).mean()


def test_risks_without_a_past_or_with_one_outcome_are_all_alike(spark):
    new = ("new", day(9), None, None, 5.0, 1.0, 1.0, "A", "B")
    old = [(f"old-{n}", day(1), day(2), False, 5.0, 1.0, 1.0, "A", "B") for n in range(2)]
    for rows, risk in (([new], 0.5), ([new, *old], 0.25)):
        rated = late_delivery_risks(spark.createDataFrame(rows, PROMISED), day(5)).collect()
        assert [tuple(r) for r in rated] == [("new", risk, None)]


def test_drift_names_missing_extra_and_stale_keys(spark):
    schema = "order_id string, payment_value double, payment_type string"
    updated = spark.createDataFrame(
        [("same", None, "a"), ("tie", 1.0, "a"), ("stale", 1.0, "a"), ("extra", 1.0, "a"), ("twice", 2.0, "a")], schema
    )
    rebuilt = spark.createDataFrame(
        [("same", None, "a"), ("tie", 1.0, "b"), ("stale", None, "a"), ("missing", 1.0, "a"), ("twice", 2.0, "a"),
         ("twice", 2.0, "a")], schema
    )
    found = table_drift(M.ORDER_PAYMENTS_FACT, updated, rebuilt).collect()
    assert {(r.key, r.problem) for r in found} == {("stale", "stale"), ("extra", "extra"), ("missing", "missing")}
    assert {r.table_name for r in found} == {"order_payments_fact"}
