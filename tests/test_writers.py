"""Writers of the same tables: leases, copies that are killed, clean-up and merged files.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import threading
import time
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.test_edge_cases import build, stage, ts
from tests.test_interruptions import CUSTOMER, Stopped, statuses, warehouse
from tests.test_interruptions import order as order_row
from tidemart.plans import models as M
from tidemart.plans.build import MartBuilder, read_model
from tidemart.plans.compaction import compact_mart, compact_table, partition_files
from tidemart.sources.ingest import FileSource, IngestError, ingest_table
from tidemart.sources.leases import LeaseLost, folder_exists, lease
from tidemart.sources.tables import append_rows
from tidemart.sources.warehouse import Warehouse
from tidemart.streaming.streams import dim_customers_stream, ingest_stream


def customers(*ids):
    return [(i, "u", "01037", "x", "S") for i in ids]


def test_a_lease_has_one_owner_at_a_time(spark, tmp_path):
    inside, most, turns = [], [], []

    def work(name):
        with lease(spark, str(tmp_path / "l")):
            inside.append(name)
            most.append(len(inside))
            time.sleep(0.02)
            inside.remove(name)
            turns.append(name)

    threads = [threading.Thread(target=work, args=(i,)) for i in range(6)]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert max(most) == 1 and sorted(turns) == list(range(6))


def test_a_dead_owner_is_followed_and_a_late_one_stops(spark, tmp_path):
    folder = tmp_path / "l"
    folder.mkdir()
    (folder / "7").touch()
    with pytest.raises(TimeoutError), lease(spark, str(folder), patience=0.1):
        pass
    os.utime(folder / "7", (time.time() - 500,) * 2)
    with lease(spark, str(folder), seconds=100) as held:
        assert [p.name for p in folder.iterdir() if not p.name.startswith(".")] != ["7"]
        held.check()
        held.renewed -= 200
        with pytest.raises(LeaseLost):
            held.check()


def test_a_copy_is_written_once_and_a_failed_one_changes_nothing(spark, tmp_path):
    wh, source = Warehouse.fresh(spark).create(), FileSource(str(tmp_path))
    path = str(tmp_path / "customers_dataset.parquet")
    places = []
    for rows in (customers("a", "b"), customers("c"), customers("d", "e", "f")):
        spark.createDataFrame(rows, CUSTOMER).write.mode("overwrite").parquet(path)
        assert ingest_table(wh, source, "customers_dataset") == len(rows) == wh.staging("stg_customers_dataset").count()
        places.append(wh.location_of(wh.staging_name("stg_customers_dataset")))
    assert places[0] == places[2] != places[1]
    # Half of the rows arrive before one fails.
    spark.createDataFrame([*customers(*"ghijklmn"), (None, "u", "1", "x", "S")], CUSTOMER).repartition(4).write.mode("overwrite").parquet(path)
    with pytest.raises(IngestError):
        ingest_table(wh, source, "customers_dataset")
    assert sorted(r.customer_id for r in wh.staging("stg_customers_dataset").collect()) == ["d", "e", "f"]


def test_unchanged_files_are_not_copied_again(spark, tmp_path, monkeypatch):
    wh, source = Warehouse.fresh(spark).create(), FileSource(str(tmp_path))
    path = str(tmp_path / "customers_dataset.parquet")
    spark.createDataFrame(customers("a", "b"), CUSTOMER).write.parquet(path)
    reads = []
    monkeypatch.setattr(FileSource, "__call__", lambda self, s, t: reads.append(t) or s.read.parquet(self._path(t)))
    assert [ingest_table(wh, source, "customers_dataset") for _ in range(3)] == [2, 2, 2] and len(reads) == 1
    spark.createDataFrame(customers("c"), CUSTOMER).write.mode("append").parquet(path)
    assert ingest_table(wh, source, "customers_dataset") == 3 and len(reads) == 2


def test_a_committed_run_leaves_no_scratch_data(spark):
    wh = warehouse(spark)
    stage(spark, wh, "orders_dataset", [order_row("o1", "created", 1)])
    build(wh, ts(2027, 1, 1), "dim_customers", "dim_sellers", "orders_fact")
    stage(spark, wh, "orders_dataset", [order_row("o1", "shipped", 3), order_row("o2", "created", 4)])
    stage(spark, wh, "sellers_dataset", [("s9", 9, "x", "S")])
    run = MartBuilder(wh, ts(2027, 1, 2))
    run.run((M.DIM_SELLERS, M.ORDERS_FACT))
    assert not any(folder_exists(spark, run.scratch(t, f)) for t in ("dim_sellers", "orders_fact") for f in ("delta", "rewrite", "replaced"))


@pytest.mark.parametrize("phase", ["prepared", "publishing"])
@pytest.mark.parametrize("table", ["dim_sellers", "orders_fact"])
def test_an_abandoned_run_without_scratch_data_does_not_block(spark, table, phase):
    wh, model = warehouse(spark), M.MODELS_BY_NAME[table]
    stage(spark, wh, "orders_dataset", [order_row("o1", "created", 1)])
    build(wh, ts(2027, 1, 1), "dim_customers", table)
    stage(spark, wh, "sellers_dataset", [("s1", 1, "x", "S"), ("s3", 3, "x", "S")])
    stage(spark, wh, "orders_dataset", [order_row("o1", "shipped", 3), order_row("o2", "created", 4)])

    def stop(name, reached):
        if reached == phase:
            raise Stopped

    run = MartBuilder(wh, ts(2027, 1, 2), on_step=stop)
    with pytest.raises(Stopped):
        run.run((model,))
    run._clear_scratch(table)
    report = build(wh, ts(2027, 1, 3), table)[0]
    assert report.rows_total == wh.mart(table).count() == (3 if table == "dim_sellers" else 2)
    assert build(wh, ts(2027, 1, 4), table)[0].rows_written == 0


def test_a_stream_and_a_daily_run_load_every_row_once(spark, tmp_path):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [(f"c{i}", "u", 1, "x", "S") for i in range(40)])
    build(wh, ts(2027, 1, 1), "dim_customers")
    stage(spark, wh, "customers_dataset", [(f"c{i}", "u", 1, "x", "S") for i in range(80)])
    for part in range(4):
        arriving = customers(*[f"c{i}" for i in range(40 + 15 * part, 55 + 15 * part)])
        spark.createDataFrame(arriving, CUSTOMER).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(CUSTOMER).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    running = dim_customers_stream(wh, stream, str(tmp_path / "chk"))
    for day in range(2, 5):
        build(wh, ts(2027, 1, day), "dim_customers")
    running.awaitTermination()
    assert Counter(r.customer_id for r in wh.mart("dim_customers").collect()) == Counter(f"c{i}" for i in range(100))


def test_a_streamed_staging_table_is_read_by_name(spark, tmp_path):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [("old", "u", 1, "x", "S")])
    for ids in ("ab", "bc"):
        spark.createDataFrame(customers(*ids), CUSTOMER).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(CUSTOMER).parquet(str(tmp_path / "in"))
        ingest_stream(wh, stream, "customers_dataset", str(tmp_path / "chk")).awaitTermination()
    # A file that the stream never committed, as a killed task would leave it.
    spark.createDataFrame([("half", "u", 1, "x", "S")], wh.staging("stg_customers_dataset").schema).write.mode("append").parquet(str(tmp_path / "stray"))
    place = wh.location_of(wh.staging_name("stg_customers_dataset")).removeprefix("file:")
    for file in (tmp_path / "stray").glob("*.parquet"):
        os.link(file, f"{place}/{file.name}")
    assert sorted(r.customer_id for r in wh.staging("stg_customers_dataset").collect()) == ["a", "b", "b", "c"]
    build(wh, ts(2027, 1, 1), "dim_customers")
    assert wh.mart("dim_customers").count() == 4


def fact_of_many_files(spark):
    wh = warehouse(spark)
    line = [("o1", 1, "p", "s1", ts(2025, 1, 1), 1.0, 1.0)]
    stage(spark, wh, "order_items_dataset", line)
    build(wh, ts(2027, 1, 1), "order_items_fact")
    schema = wh.mart("order_items_fact").select(*M.ORDER_ITEMS_FACT.columns).schema
    for i in range(6):
        days = [ts(2025, 1, 1).date(), ts(2025, 1, 2).date(), None]
        rows = [(f"o{9 - i}", n, f"p{n}", "s1", day, 1.0, None) for n in range(5) for day in days] * 2
        append_rows(spark, wh.mart_name("order_items_fact"), spark.createDataFrame(rows, schema), M.ORDER_ITEMS_FACT, 1)
    return wh


def bag(wh):
    return Counter(tuple(r) for r in read_model(wh, M.ORDER_ITEMS_FACT).collect())


def test_merged_files_hold_the_same_rows_in_order(spark):
    wh = fact_of_many_files(spark)
    before, builder = bag(wh), MartBuilder(wh, ts(2027, 2, 1), run_kind="compact")
    name, rows, partitions, files_before, files_after = compact_table(builder, M.ORDER_ITEMS_FACT)
    assert (name, rows, partitions, files_after) == ("order_items_fact", 181, 3, 3) and files_before > 18
    assert bag(wh) == before
    for file in wh.mart(name).inputFiles():
        keys = [tuple(r) for r in spark.read.parquet(file).select("order_id", "product_id", "seller_id").collect()]
        assert keys == sorted(keys)
    files = set(wh.mart(name).inputFiles())
    assert compact_table(builder, M.ORDER_ITEMS_FACT)[3:] == (3, 3) and set(wh.mart(name).inputFiles()) == files
    small = partition_files(wh, M.ORDER_ITEMS_FACT, target_bytes=1000).agg(F.min("needed")).first()[0]
    assert small > 1


def test_a_killed_merge_is_finished_by_the_next_run(spark):
    wh = fact_of_many_files(spark)
    before = bag(wh)

    def stop(table, phase):
        if phase == "publishing":
            # A day is gone when its new files are not yet in place.
            spark.sql(f"ALTER TABLE {wh.mart_name(table)} DROP PARTITION (shipping_limit_date='2025-01-01')")
            raise Stopped

    with pytest.raises(Stopped):
        compact_table(MartBuilder(wh, ts(2027, 2, 1), run_kind="compact", on_step=stop), M.ORDER_ITEMS_FACT)
    assert bag(wh) != before
    build(wh, ts(2027, 2, 2), "order_items_fact")
    assert bag(wh) == before
    assert wh.mart("order_items_fact").count() == 181


def test_orders_without_changes_stay_after_a_merge_of_all_facts(spark):
    wh = fact_of_many_files(spark)
    stage(spark, wh, "orders_dataset", [order_row("o1", "created", 1)])
    stage(spark, wh, "order_reviews_dataset", [("r1", "o1", 5, ts(2025, 1, 1), None)])
    build(wh, ts(2027, 1, 2), "dim_customers", "orders_fact", "orders_reviews_fact")
    report = compact_mart(wh, ts(2027, 2, 1)).collect()
    assert [r.table_name for r in report] == ["orders_fact", "order_items_fact", "orders_reviews_fact"]
    assert statuses(wh) == [("o1", "created")]
