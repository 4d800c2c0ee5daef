"""Writing mart tables with their declared layout.

* partitioned tables (by a date, or by the UTC day of a timestamp through a
  helper column) get one file per partition from a write that is small enough
  for any partition to suit one task, since tiny files cost more than their
  rows; larger writes are range-distributed on (partition, cluster columns), so a
  busy day is split over several tasks while each file still covers a narrow
  range of the clustering columns;
* bucketed tables are hash-distributed into their bucket count, so a write adds
  one sorted file per bucket; a bucket swollen by a hot key is split over
  several tasks and files;
* other clustered tables are range-distributed and sorted on the cluster
  columns, which makes Parquet min/max statistics selective;
* the rest are written as the plan leaves them, so a key holding a large
  share of the rows is never funnelled into one task.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.plans.models import Layout, Model
from tidemart.sources.warehouse import session_conf

#: Rows a write task or a bucket should hold at most, on average.
ROWS_PER_TASK = 2_000_000


def with_partition_column(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the helper partition column when the layout derives one."""
    if layout.partition_expr is not None:
        return df.withColumn(layout.partition, layout.partition_expr())
    return df


def write_parallelism(spark: SparkSession, rows: int) -> int:
    """Tasks for a partitioned or clustered write of about ``rows`` rows.

    At least the session's shuffle parallelism, given explicitly so that
    adaptive execution cannot merge a small delta that spans many partition
    folders into a single task writing them one by one.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def buckets_for(rows: int, least: int) -> int:
    """``least``, doubled until a bucket of a table of ``rows`` rows suits one task."""
    while least * ROWS_PER_TASK < rows:
        least *= 2
    return least


def arrange(df: DataFrame, model: Model, rows: int, bucket_count: int | None = None) -> DataFrame:
    """Distribute and sort about ``rows`` rows for writing in the model's layout."""
    layout = model.layout
    df = with_partition_column(df, layout)
    if layout.buckets is not None:
        count, column = layout.buckets
        df = df.hint("rebalance", bucket_count or count, F.col(column))
        return df.sortWithinPartitions(*layout.cluster_by) if layout.cluster_by else df
    order = ([layout.partition] if layout.partition else []) + list(layout.cluster_by)
    if order:
        n = write_parallelism(df.sparkSession, rows)
        if layout.partition and rows <= ROWS_PER_TASK:
            # Starting a task takes longer than writing a few small files.
            n = min(n, 2 * df.sparkSession.sparkContext.defaultParallelism)
            return df.repartition(n, layout.partition).sortWithinPartitions(*order)
        return df.repartitionByRange(n, *order, *model.key).sortWithinPartitions(*order)
    return df


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count observed while it is written (read ``obs.get['rows']``)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def table_columns(model: Model) -> list[str]:
    """Stored column order: model columns, then a helper partition column if any."""
    cols = list(model.columns)
    if model.layout.partition and model.layout.partition not in cols:
        cols.append(model.layout.partition)
    return cols


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    *,
    comment: str = "",
    partition: str | None = None,
    buckets: tuple[int, str] | None = None,
    sort_by: Iterable[str] = (),
) -> None:
    """Create an empty Parquet table.

    Rows are written only once the table is in the catalog, so a write that is
    killed can be followed by dropping the table and its files together. If
    files that belong to no table lie in its place, it gets a folder of its own.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    ddl = f"CREATE TABLE {name} ({columns}) USING parquet COMMENT '{comment}'"
    if partition:
        ddl += f" PARTITIONED BY ({partition})"
    if buckets:
        ordered = ", ".join(sort_by)
        ddl += f" CLUSTERED BY ({buckets[1]})" + (f" SORTED BY ({ordered})" if ordered else "")
        ddl += f" INTO {buckets[0]} BUCKETS"
    try:
        spark.sql(ddl)
    except PySparkException as exc:
        if exc.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        database, table = name.split(".")
        folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        spark.sql(f"{ddl} LOCATION '{folder}/{table}-{uuid.uuid4().hex}'")


def replace_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    model: Model,
    rows: int,
    bucket_count: int | None = None,
) -> int:
    """Create or replace a table from ``df`` with the model's layout; rows written.

    ``rows``, about the number of rows in ``df``, sizes the write and the
    buckets. ``bucket_count`` sets the number of buckets instead; later appends
    keep the count the table was created with.
    """
    layout = model.layout
    buckets = None
    if layout.buckets:
        buckets = (bucket_count or buckets_for(rows, layout.buckets[0]), layout.buckets[1])
    arranged = arrange(df, model, rows, buckets and buckets[0])
    out, obs = counted(arranged.select(*table_columns(model)))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(
        spark,
        name,
        out.schema,
        comment=f"{model.name}: star schema table",
        partition=layout.partition,
        buckets=buckets,
        sort_by=layout.cluster_by if buckets else (),
    )
    # A partition column comes last in the table, wherever the model has it.
    out.select(*_stored_order(spark, name)).write.insertInto(name)
    return int(obs.get["rows"])


def _stored_order(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def stored_bucket_count(spark: SparkSession, name: str) -> int | None:
    """Bucket count a table was created with, from the catalog."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Num Buckets" and row[1]:
            return int(row[1])
    return None


def append_rows(spark: SparkSession, name: str, df: DataFrame, model: Model, rows: int) -> int:
    """Append about ``rows`` rows to an existing table, keeping its layout; rows appended."""
    buckets = stored_bucket_count(spark, name) if model.layout.buckets else None
    out, obs = counted(arrange(df, model, rows, buckets).select(*_stored_order(spark, name)))
    out.write.insertInto(name)
    return int(obs.get["rows"])


# The overwrite mode is a session setting; concurrent rewrites take turns.
_OVERWRITE_LOCK = threading.Lock()


def overwrite_partitions(spark: SparkSession, name: str, df: DataFrame, model: Model) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    replace_partitions(spark, name, arrange(df, model, df.count()))


def replace_partitions(spark: SparkSession, name: str, arranged: DataFrame) -> None:
    """Replace the partitions present in ``arranged``, with its rows as they are distributed and sorted."""
    with _OVERWRITE_LOCK, session_conf(
        spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        arranged.select(*_stored_order(spark, name)).write.insertInto(name, overwrite=True)


def _literal(value: object) -> str:
    if value is None:
        return "NULL"
    return f"'{value}'" if not isinstance(value, int | float) else str(value)


def drop_partitions(spark: SparkSession, name: str, column: str, values: Iterable[object]) -> None:
    """Drop partitions of ``column`` that hold the given values, if they exist."""
    for value in values:
        if value is None:
            # The NULL partition is stored under Hive's default partition name.
            spec = f"{column}='__HIVE_DEFAULT_PARTITION__'"
        else:
            spec = f"{column}={_literal(str(value))}"
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")


def distinct_values(df: DataFrame, column: str) -> list[object]:
    """Distinct values of a partition column (bounded by the table's partition count)."""
    return [r[0] for r in df.select(column).distinct().collect()]

