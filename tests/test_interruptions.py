"""Runs that stop half-way, repeated orders and parallel streams.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import build, stage, ts
from tidemart.plans import models as M
from tidemart.plans.build import MartBuilder, read_model
from tidemart.plans.reports import split_payments
from tidemart.sources.ingest import FileSource, ingest_table
from tidemart.sources.tables import append_rows
from tidemart.sources.warehouse import Warehouse
from tidemart.streaming.streams import dim_customers_stream, orders_fact_stream

CUSTOMER = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
ORDER = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, order_approved_at timestamp, "
    "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"
)


def order(order_id, status, day):
    return (order_id, "c1", status, ts(2025, 1, day), None, None, None, None)


def warehouse(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [("c1", "u1", 1, "x", "S")])
    stage(spark, wh, "sellers_dataset", [("s1", 1, "x", "S"), ("s2", 2, "y", "S")])
    return wh


def statuses(wh):
    return sorted((r.order_id, r.order_status) for r in read_model(wh, M.ORDERS_FACT).collect())


@pytest.mark.parametrize("table", ["dim_sellers", "orders_fact"])
def test_first_build_follows_files_left_by_a_killed_one(spark, table):
    wh = warehouse(spark)
    stage(spark, wh, "orders_dataset", [order("o1", "created", 1), order("o2", "shipped", 2)])
    folder = spark.catalog.getDatabase(wh.mart_db).locationUri
    for left in (table, "_build_log"):
        spark.range(3).write.parquet(f"{folder}/{left}")
    names = ["dim_customers", table] if table == "orders_fact" else [table]
    assert build(wh, ts(2027, 1, 1), *names)[-1].rows_total == 2
    assert wh.mart(table).count() == 2


def test_first_build_replaces_a_half_written_table(spark):
    wh = warehouse(spark)
    build(wh, ts(2027, 1, 1), "dim_sellers")
    MartBuilder(wh, ts(2027, 1, 1)).log.forget(["dim_sellers"])
    assert build(wh, ts(2027, 1, 2), "dim_sellers")[0].rows_total == 2 == wh.mart("dim_sellers").count()


def test_every_stored_copy_of_an_order_is_replaced(spark):
    wh = warehouse(spark)
    stage(spark, wh, "orders_dataset", [order("o1", "created", 1), order("o1", "approved", 2), order("o2", "created", 2)])
    build(wh, ts(2027, 1, 1), "dim_customers", "orders_fact")
    stage(spark, wh, "orders_dataset", [order("o1", "delivered", 5), order("o3", "created", 6)])
    report = build(wh, ts(2027, 1, 2), "orders_fact")[0]
    assert statuses(wh) == [("o1", "delivered"), ("o1", "delivered"), ("o2", "created"), ("o3", "created")]
    assert (report.rows_written, report.rows_total) == (3, 4)


class Stopped(RuntimeError):
    pass


@pytest.mark.parametrize("table", ["dim_sellers", "orders_fact"])
def test_a_later_run_finishes_an_abandoned_one(spark, table):
    wh = warehouse(spark)
    stage(spark, wh, "orders_dataset", [order("o1", "created", 1)])
    build(wh, ts(2027, 1, 1), "dim_customers", table)
    stage(spark, wh, "sellers_dataset", [(f"s{i}", i, "x", "S") for i in range(1, 5)])
    stage(spark, wh, "orders_dataset", [order("o1", "shipped", 3), order("o2", "created", 4)])
    model = M.MODELS_BY_NAME[table]

    def stop(name, phase):
        if phase == "publishing":
            if table == "dim_sellers":
                rows = spark.read.parquet(run.scratch(table, "delta")).where("seller_id = 's3'")
                append_rows(spark, wh.mart_name(table), rows, model, 1)
            raise Stopped

    run = MartBuilder(wh, ts(2027, 1, 2), on_step=stop)
    with pytest.raises(Stopped):
        run.run((model,))
    # The source has moved on: what was prepared is only in scratch.
    stage(spark, wh, "sellers_dataset", [("s9", 9, "x", "S")])
    stage(spark, wh, "orders_dataset", [order("o3", "created", 6)])
    report = build(wh, ts(2027, 1, 3), table)[0]
    assert report.rows_total == wh.mart(table).count() == (5 if table == "dim_sellers" else 3)
    if table == "orders_fact":
        assert statuses(wh) == [("o1", "shipped"), ("o2", "created"), ("o3", "created")]


def test_streams_with_their_own_checkpoints_both_load(spark, tmp_path):
    wh = Warehouse.fresh(spark).create()
    for name in ("a", "b"):
        spark.createDataFrame([(name, "u", "01037", "x", "S")], CUSTOMER).write.parquet(str(tmp_path / name))
        stream = spark.readStream.schema(CUSTOMER).parquet(str(tmp_path / name))
        dim_customers_stream(wh, stream, str(tmp_path / f"chk-{name}")).awaitTermination()
    assert sorted(r.customer_id for r in wh.mart("dim_customers").collect()) == ["a", "b"]


def test_an_empty_first_file_does_not_stop_the_order_stream(spark, tmp_path):
    wh = warehouse(spark)
    build(wh, ts(2027, 1, 1), "dim_customers")
    for rows in ([], [order("o1", "created", 1)]):
        spark.createDataFrame(rows, ORDER).write.mode("append").parquet(str(tmp_path / "orders"))
        stream = spark.readStream.schema(ORDER).parquet(str(tmp_path / "orders"))
        orders_fact_stream(wh, stream, str(tmp_path / "chk")).awaitTermination()
    assert statuses(wh) == [("o1", "created")]


def test_a_repeated_payment_row_is_one_payment(spark):
    rows = [("o1", 1, 5.0), ("o1", 1, 5.0), ("o2", 1, 5.0), ("o2", 2, 5.0), ("o2", 2, 5.0)]
    payments = spark.createDataFrame(rows, "order_id string, payment_sequential long, payment_value double")
    found = split_payments(payments, payments.limit(0)).select("order_id", "payments", F.col("total_paid")).collect()
    assert [tuple(r) for r in found] == [("o2", 2, 10.0)]


def test_zip_text_may_have_any_number_of_digits(spark, tmp_path):
    spark.createDataFrame([("c", "u", "0000000000000000004110", "x", "S")], CUSTOMER).write.parquet(
        str(tmp_path / "customers_dataset.parquet")
    )
    wh = Warehouse.fresh(spark).create()
    assert ingest_table(wh, FileSource(str(tmp_path)), "customers_dataset") == 1
    assert wh.staging("stg_customers_dataset").first().customer_zip_code_prefix == 4110
