"""Physical layout of the mart and the plans that rely on it."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tidemart.plans import jobs
from tidemart.plans import models as M
from tidemart.plans.build import full_result, new_rows
from tidemart.sources.tables import ROWS_PER_TASK, append_rows, arrange, buckets_for, replace_table, write_parallelism
from tidemart.sources.warehouse import Warehouse, session_conf
from tidemart.plans.reports import items_in_date_range, orders_in_day_range, payments_of_orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reads_only_its_partitions(spark, sf_small):
    wh, _ = jobs.first_build(spark, sf_small, "orders_fact")
    all_days = spark.sql(f"SHOW PARTITIONS {wh.mart_name('orders_fact')}").count()
    df = orders_in_day_range(wh, date(2025, 3, 1), date(2025, 3, 7))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(order_purchase_day" in plan
    listed = int(re.search(r"InMemoryFileIndex\((\d+) paths\)", plan).group(1))
    assert listed <= 7 < all_days


def test_date_range_reads_only_its_partitions(spark, sf_small):
    wh, _ = jobs.first_build(spark, sf_small, "order_items_fact")
    df = items_in_date_range(wh, date(2025, 11, 20), date(2025, 11, 30))
    plan = plan_of(df)
    listed = int(re.search(r"InMemoryFileIndex\((\d+) paths\)", plan).group(1))
    assert listed <= 11


def test_payment_lookup_reads_only_matching_buckets(spark, sf_small):
    wh, facts = jobs.first_build(spark, sf_small, "order_payments_fact")
    ids = [r.order_id for r in facts.limit(2).collect()]
    df = payments_of_orders(wh, ids + [None, "no-such-order"])
    assert sorted(r.order_id for r in df.collect()) == sorted(ids)
    selected = re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan_of(df))
    assert selected and int(selected.group(1)) <= 2 < int(selected.group(2))


def test_only_the_category_model_runs_python(spark, sf_small):
    wh = jobs._built(spark, sf_small)
    for model in M.MODELS:
        plan = plan_of(full_result(model, wh, jobs.DEFAULT_RUN_TS))
        python = "ArrowEvalPython" in plan or "BatchEvalPython" in plan
        assert python == (model is M.DIM_PRODUCT_CATEGORY_TRANSLATION), model.name


def test_the_order_side_of_the_customer_lookup_is_never_broadcast(spark, sf_small):
    wh = jobs._built(spark, sf_small)
    plan = plan_of(full_result(M.ORDERS_FACT, wh, jobs.DEFAULT_RUN_TS))
    assert "BuildLeft" not in plan


def test_files_of_a_clustered_table_are_sorted(spark, sf_small):
    wh, products = jobs.first_build(spark, sf_small, "dim_products")
    files = spark.table(wh.mart_name("dim_products")).inputFiles()
    for f in files:
        ids = [r.product_id for r in spark.read.parquet(f).select("product_id").collect()]
        assert ids == sorted(ids)


def test_hot_customers_are_joined_apart_from_the_rest(spark, sf_medium):
    wh, _ = jobs.first_build(spark, sf_medium, "dim_customers")
    jobs._ingest_all(wh, jobs.FileSource(sf_medium), ["orders_dataset"])
    from tidemart.operators.joins import hot_keys

    assert hot_keys(wh.staging("stg_orders_dataset"), "customer_id", 0.01)
    plan = plan_of(full_result(M.ORDERS_FACT, wh, jobs.DEFAULT_RUN_TS))
    assert "Union" in plan


def test_updates_leave_out_stored_rows_before_ranking(spark, sf_small):
    wh = jobs._built(spark, sf_small)
    for model in (M.DIM_GEOLOCATION, M.ORDER_PAYMENTS_FACT, M.ORDERS_REVIEWS_FACT):
        # A plan prints its last step first.
        plan = plan_of(new_rows(model, wh, jobs.DEFAULT_RUN_TS))
        assert plan.index("Window [row_number") < plan.index("LeftAnti"), model.name
    items = plan_of(new_rows(M.ORDER_ITEMS_FACT, wh, jobs.DEFAULT_RUN_TS, mark=20_000))
    assert "PushedFilters: [IsNotNull(shipping_limit_date), GreaterThanOrEqual(shipping_limit_date" in items


@pytest.mark.parametrize("model", [M.DIM_CUSTOMERS, M.ORDER_PAYMENTS_FACT])
def test_updates_shuffle_no_stored_keys(spark, sf_small, model):
    wh = jobs._built(spark, sf_small)
    # Small tables would be broadcast; large ones are not.
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = plan_of(new_rows(model, wh, jobs.DEFAULT_RUN_TS)).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    at = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    steps = []
    while "LeftAnti" not in lines[at]:
        at = max(i for i in range(at) if depth[i] < depth[at])
        steps.append(lines[at])
    assert len(steps) > 1 and not any("Exchange" in step for step in steps)


def test_a_hot_key_is_written_by_several_tasks(spark):
    # Made-up customers: one id holds most rows.
    ids = F.when(F.col("id") % 4 > 0, F.lit("hot")).otherwise(F.sha2(F.col("id").cast("string"), 256))
    rows = spark.range(400_000).select(ids.alias("customer_id"), *[F.uuid().alias(c) for c in M.DIM_CUSTOMERS.columns[1:]])
    wh = Warehouse.fresh(spark).create()
    name = wh.mart_name("dim_customers")
    with session_conf(spark, **{"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB"}):
        assert replace_table(spark, name, rows, M.DIM_CUSTOMERS, 400_000) == 400_000
    hot = spark.table(name).where("customer_id = 'hot'")
    assert hot.count() == 300_000 and hot.select(F.input_file_name()).distinct().count() > 1


def test_larger_tables_are_written_by_more_tasks(spark):
    rows = 100 * ROWS_PER_TASK
    assert write_parallelism(spark, 10) == 8
    assert write_parallelism(spark, rows) == 100 and write_parallelism(spark, 10 * rows) == 1000
    assert buckets_for(10, 16) == 16 and buckets_for(rows, 16) == 128


def test_a_small_append_adds_one_file_to_each_day(spark):
    wh = Warehouse.fresh(spark).create()
    name = wh.mart_name("orders_reviews_fact")
    day = F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 5).cast("int"))
    rows = spark.range(5000).select(
        F.col("id").cast("string").alias("review_id"), F.col("id").cast("string").alias("order_id"),
        F.lit(5).alias("review_score"), day.alias("review_creation_date"), F.lit(None).cast("timestamp").alias("review_answer_timestamp"),
    )
    replace_table(spark, name, rows.limit(0), M.ORDERS_REVIEWS_FACT, 0)
    with session_conf(spark, **{"spark.sql.shuffle.partitions": "300"}):
        assert append_rows(spark, name, rows, M.ORDERS_REVIEWS_FACT, 5000) == 5000
        assert arrange(rows, M.ORDERS_REVIEWS_FACT, 5000).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        large = arrange(rows, M.ORDERS_REVIEWS_FACT, 2 * ROWS_PER_TASK)
        tasks = large.select("review_creation_date", F.spark_partition_id()).distinct().groupBy("review_creation_date").count()
        assert min(r["count"] for r in tasks.collect()) > 1
    spark.catalog.refreshTable(name)
    assert len(spark.table(name).inputFiles()) == 5 and spark.table(name).count() == 5000


def test_a_payment_lookup_leaves_the_session_as_it_was(spark, sf_small):
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting)
    wh, _ = jobs.first_build(spark, sf_small, "order_payments_fact")
    payments_of_orders(wh, ["no-such-order"]).collect()
    assert spark.conf.get(setting) == before
