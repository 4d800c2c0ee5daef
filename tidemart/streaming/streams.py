"""Continuous versions of the staging copy and of two models.

* :func:`ingest_stream` fills a staging table as files of its source arrive,
  conformed exactly as the daily copy conforms them. It writes through Spark's
  file sink, whose commit log makes every file land exactly once across stops
  and restarts. The staging table reads the stream's folder, so models and
  queries find the committed rows under the table's name.
* :func:`orders_fact_stream` and :func:`dim_customers_stream` apply the
  daily model rules to each micro-batch (high-water mark and upsert for
  orders, new keys only for customers). Each micro-batch is one resumable
  build identified by its batch id, so a batch replayed after a failure is
  applied once.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.plans import models as M
from tidemart.plans.build import MartBuilder
from tidemart.schemas import CUSTOMERS, ORDERS, STAGING_BY_SOURCE, StagingTable
from tidemart.sources.ingest import (
    conform,
    create_staging,
    decimals_to_double,
    lower_case_names,
    point_to,
)
from tidemart.sources.warehouse import Warehouse


def read_source_stream(
    spark: SparkSession, folder: str, schema, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``, as a stream with a fixed schema.

    All files that wait form one micro-batch. ``max_files_per_trigger`` splits
    them; a model then treats each part as a day of its own, so that files whose
    rows share keys, or whose times overlap, should not be split.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def conformed_stream(stream: DataFrame, table: StagingTable) -> DataFrame:
    """The stream in the staging schema of ``table`` (NULL required values fail it)."""
    raw = decimals_to_double(lower_case_names(stream), ("geolocation_lat", "geolocation_lng"))
    return conform(raw, table)


def _stream_id(checkpoint: str) -> str:
    """A short name for the stream that keeps its progress in ``checkpoint``."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def ingest_stream(
    wh: Warehouse, stream: DataFrame, source: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Fill the staging table of ``source`` with arriving rows; start again with the same ``checkpoint`` to go on.

    The table holds the stream's rows from its start on, in place of an earlier
    copy; a daily copy of the same source takes the table over again.
    """
    table = STAGING_BY_SOURCE[source]
    wh.create()
    create_staging(wh, [table])
    name, folder = wh.staging_name(table.name), f"{wh.staging_folder(table.name)}-stream-{_stream_id(checkpoint)}"
    if wh.location_of(name) != folder:
        point_to(wh, name, folder)
    writer = (
        conformed_stream(stream, table)
        .writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _stream_warehouse(wh: Warehouse, stream_id: str) -> Warehouse:
    """Same mart; a staging database for each stream that holds its current micro-batch."""
    return wh.with_databases(f"{wh.mart_db}_stream_{stream_id}", wh.mart_db)


def _batch_time(batch_id: int) -> datetime:
    # Micro-batches are ordered by id; their run timestamps must be too.
    return datetime.fromtimestamp(batch_id, tz=timezone.utc)


def apply_batches(
    wh: Warehouse, stream: DataFrame, table: StagingTable, models: tuple[M.Model, ...],
    checkpoint: str, *, available_now: bool = True,
) -> StreamingQuery:
    """Run ``models`` over each micro-batch of ``stream`` as if it were a day's staging copy."""
    # Batches are numbered from 0 in every checkpoint, so its folder is part of a run's name.
    stream_id = _stream_id(checkpoint)
    batch_wh = _stream_warehouse(wh, stream_id).create()
    create_staging(batch_wh, [table])
    staged = batch_wh.staging_name(table.name)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            # A first build from nothing would leave a fact without a mark, which never loads.
            return
        batch.write.insertInto(staged, overwrite=True)
        wh.spark.catalog.refreshTable(staged)
        MartBuilder(batch_wh, _batch_time(batch_id), run_kind=f"stream-{stream_id}").run(models)

    writer = (
        conformed_stream(stream, table)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def dim_customers_stream(
    wh: Warehouse, customers: DataFrame, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the customer dimension up to date, inserting only customer ids not yet stored."""
    return apply_batches(wh, customers, CUSTOMERS, (M.DIM_CUSTOMERS,), checkpoint,
                         available_now=available_now)


def orders_fact_stream(
    wh: Warehouse, orders: DataFrame, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the order fact up to date: per batch, rows after the stored mark, upserted.

    The customer dimension is read from the mart as it stands when the
    batch runs.
    """
    return apply_batches(wh, orders, ORDERS, (M.ORDERS_FACT,), checkpoint,
                         available_now=available_now)
