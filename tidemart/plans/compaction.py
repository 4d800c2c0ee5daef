"""Merge the small files that daily runs leave in partitioned fact tables.

Every update adds a file to each day it touches, and reading a day costs time per
file. A partition is rewritten if its rows fit into fewer files of the target
size; files stay sorted by the table's clustered columns. The new files are
written to scratch and logged before they replace the old ones, so a job that
dies on the way is finished by the next writer of the table.
"""

from __future__ import annotations

import copy
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.plans.build import MartBuilder
from tidemart.plans.models import MODELS, Model
from tidemart.sources.tables import table_columns
from tidemart.sources.warehouse import Warehouse, session_conf

TARGET_BYTES = 128 << 20
REPORT_SCHEMA = "table_name string, row_count long, partitions long, files_before long, files_after long"


def partition_files(wh: Warehouse, model: Model, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per partition of a table: ``rows``, ``files`` and ``needed``, the fewest files of the target size."""
    part = model.layout.partition
    wh.spark.catalog.refreshTable(wh.mart_name(model.name))
    # Reads no column but the partition's: file names and sizes come with the rows.
    files = wh.mart(model.name).groupBy(part, "_metadata.file_path", "_metadata.file_size").count()
    return files.groupBy(part).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("files"),
        F.ceil(F.sum("file_size") / target_bytes).alias("needed"),
    )


def compact_table(builder: MartBuilder, model: Model, target_bytes: int = TARGET_BYTES) -> tuple[str, int, int, int, int]:
    """Merge the files of one partitioned table; a row of the report."""
    builder = copy.copy(builder)
    wh, part = builder.wh, model.layout.partition
    with builder.owning(model.name):
        builder.finish_others(model, wh.mart_name(model.name))
        before = state = partition_files(wh, model, target_bytes).collect()
        # Merged files are smaller than their parts together, so that a few more may fit.
        while crowded := [(r[part], r.needed) for r in state if r.files > r.needed]:
            needed = wh.spark.createDataFrame(crowded, f"_part {wh.mart(model.name).schema[part].dataType.simpleString()}, _needed long")
            # The filter keeps Spark from reading the other partitions.
            among = F.col(part).isNull() | F.col(part).isin([value for value, _ in crowded if value is not None])
            rows = wh.mart(model.name).where(among).join(F.broadcast(needed), F.col(part).eqNullSafe(F.col("_part")))
            # Each rewrite is a run of its own in the log.
            builder.run_id = f"compact-{uuid.uuid4().hex}"
            file = F.pmod(F.xxhash64(*model.key), F.col("_needed")).alias("_file")
            builder.rewrite_files(model, rows.select(*table_columns(model), file), model.layout.cluster_by)
            state = partition_files(wh, model, target_bytes).collect()
    return model.name, sum(r.rows for r in state), len(state), sum(r.files for r in before), sum(r.files for r in state)


def compact_mart(wh: Warehouse, run_ts: datetime, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of all partitioned facts; rows, partitions and files per table."""
    builder = MartBuilder(wh, run_ts, run_kind="compact")
    # Folders are listed by one task per core; by default each of a thousand days would get its own.
    cores = str(wh.spark.sparkContext.defaultParallelism)
    listing = session_conf(wh.spark, **{"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores})
    with listing, ThreadPoolExecutor(max_workers=builder.parallelism) as pool:
        report = list(pool.map(lambda m: compact_table(builder, m, target_bytes), [m for m in MODELS if m.layout.partition]))
    return wh.spark.createDataFrame(report, REPORT_SCHEMA)
