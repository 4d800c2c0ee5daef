"""Build or update the star schema from staging, resumably.

For each model, in dependency order (categories before products, customers
before orders):

* a table that was never committed is built whole (first build);
* a committed table is updated by the model's rule: insert the rows whose
  key is ``NOT IN`` the stored keys, insert the rows whose name equals no
  stored name, or load rows strictly after the stored high-water mark and
  upsert them on the key, rewriting only the partitions a changed row
  leaves or enters.

A run is identified by its timestamp. Each step is recorded in the mart's
build log: the delta of an update is first written to the shared scratch
folder (``prepared``), then applied (``publishing``), then ``committed``.
Started again with the same timestamp after a stop at any point, the build
skips committed tables, re-applies a prepared delta idempotently, and so
ends with exactly the tables of one uninterrupted run: no delta is loaded
twice and no table is left half written.

A table is written under a lease, so a stream and a daily run take turns. An
unfinished run found under the lease has no living owner: it is finished first,
or closed if its scratch folder is gone. A committed run leaves no scratch data.

Known consequences of the rules, kept on purpose: rows that arrive late
(at or before the mark, or with a NULL time) never load; a stored row
never changes under an insert-only rule; an empty stored table has no mark
and loads nothing.
"""

from __future__ import annotations

import copy
import json
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.columns import MICROS_PER_DAY
from tidemart.operators.joins import with_new_keys
from tidemart.plans import models as M
from tidemart.plans.models import HIGH_WATER, MODELS, NEW_KEYS, NEW_NAMES, Model
from tidemart.sources.leases import Lease, folder_exists, lease, remove_folder
from tidemart.sources.tables import (
    append_rows,
    counted,
    create_table,
    distinct_values,
    drop_partitions,
    overwrite_partitions,
    replace_partitions,
    replace_table,
    table_columns,
    with_partition_column,
    write_parallelism,
)
from tidemart.sources.warehouse import Warehouse

BUILD_LOG = "_build_log"
PREPARED, PUBLISHING, COMMITTED = "prepared", "publishing", "committed"
#: A run of which nothing is left to finish.
ABANDONED = "abandoned"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_total", T.LongType()),
        T.StructField("detail", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("segment", T.StringType()),
    ]
)

#: In the log: a run that only rewrote files, with the order of the rows in them.
REWRITTEN = "rewritten"

# Segment that new log entries are appended to.
LIVE_SEGMENT = "live"

BUILD_REPORT_SCHEMA = "table_name string, rows_written bigint, rows_total bigint"

# Models that read another model of the same run, and what they read.
READS_MODEL = {
    M.DIM_PRODUCTS.name: M.DIM_PRODUCT_CATEGORY_TRANSLATION.name,
    M.ORDERS_FACT.name: M.DIM_CUSTOMERS.name,
}

# Appends to one table from concurrent jobs would share its commit folder.
_LOG_LOCK = threading.Lock()


def build_waves(models: tuple[Model, ...]) -> list[list[Model]]:
    """Models grouped so each group only reads models of earlier groups."""
    names = {m.name for m in models}
    first = [m for m in models if READS_MODEL.get(m.name) not in names]
    second = [m for m in models if READS_MODEL.get(m.name) in names]
    return [w for w in (first, second) if w]


def run_id_of(run_ts: datetime, kind: str = "build") -> str:
    ts = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)
    return f"{kind}-{ts.astimezone(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"


@dataclass
class _LogEntry:
    phase: str
    rows_written: int | None
    rows_total: int | None
    detail: dict


class BuildLog:
    """Phases of each table's build per run, stored as a small mart table."""

    def __init__(self, wh: Warehouse) -> None:
        self.wh = wh
        self.name = wh.mart_name(BUILD_LOG)

    def _table(self) -> DataFrame | None:
        if not self.wh.exists(self.name):
            return None
        return self.wh.spark.table(self.name)

    def latest(self, table: str, run_id: str) -> _LogEntry | None:
        log = self._table()
        if log is None:
            return None
        rows = log.where((F.col("table_name") == table) & (F.col("run_id") == run_id)).collect()
        if not rows:
            return None
        rank = {PREPARED: 0, PUBLISHING: 1, COMMITTED: 2, ABANDONED: 2}
        rows = sorted(rows, key=lambda r: (rank[r.phase], r.logged_at))
        detail: dict = {}
        for r in rows:
            detail.update(json.loads(r.detail or "{}"))
        last = rows[-1]
        written = next((r.rows_written for r in reversed(rows) if r.rows_written is not None), None)
        return _LogEntry(last.phase, written, last.rows_total, detail)

    def last_total(self, table: str) -> int | None:
        """Row total recorded by the table's latest commit, if any."""
        log = self._table()
        if log is None:
            return None
        rows = (
            log.where((F.col("table_name") == table) & F.col("phase").isin(COMMITTED, ABANDONED))
            .orderBy(F.col("logged_at").desc())
            .limit(1)
            .collect()
        )
        return rows[0].rows_total if rows else None

    def unfinished(self, table: str, run_id: str) -> list[str]:
        """Other runs that prepared changes to the table but never finished, oldest first."""
        log = self._table()
        if log is None:
            return []
        rows = (
            log.where((F.col("table_name") == table) & (F.col("run_id") != run_id))
            .groupBy("run_id")
            .agg(F.min("logged_at").alias("began"), F.count_if(F.col("phase").isin(COMMITTED, ABANDONED)).alias("done"))
            .where("done = 0")
            .orderBy("began")
            .collect()
        )
        return [r.run_id for r in rows]

    def ever_committed(self, table: str) -> bool:
        log = self._table()
        if log is None:
            return False
        hit = log.where((F.col("table_name") == table) & (F.col("phase") == COMMITTED)).limit(1)
        return hit.count() > 0

    def record(
        self,
        table: str,
        run_id: str,
        phase: str,
        rows_written: int | None = None,
        rows_total: int | None = None,
        detail: dict | None = None,
    ) -> None:
        row = [
            (
                table,
                run_id,
                phase,
                rows_written,
                rows_total,
                json.dumps(detail or {}, default=str),
                datetime.now(timezone.utc),
                LIVE_SEGMENT,
            )
        ]
        with self._alone():
            self._append(self.wh.spark.createDataFrame(row, LOG_SCHEMA))

    @contextmanager
    def _alone(self) -> Iterator[None]:
        """Keep other writers, here and elsewhere, from changing the log."""
        with _LOG_LOCK, lease(self.wh.spark, self.wh.scratch("leases", BUILD_LOG)):
            yield

    def _append(self, rows: DataFrame) -> None:
        if not self.wh.exists(self.name):
            create_table(self.wh.spark, self.name, LOG_SCHEMA, partition="segment")
        rows.coalesce(1).write.insertInto(self.name)

    def forget(self, tables: list[str]) -> None:
        """Drop every entry of the given tables (after they were discarded)."""
        with self._alone():
            log = self._table()
            if log is not None:
                self._replace(log.where(~F.col("table_name").isin(tables)))

    def compact(self, max_files: int = 200) -> None:
        """Merge the log into one file once appends have left more than ``max_files``."""
        log = self._table()
        if log is not None and len(log.inputFiles()) > max_files:
            with self._alone():
                self.wh.spark.catalog.refreshTable(self.name)
                self._replace(self._table())

    def _replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole log without a moment in which it is missing.

        The rows are written as a new segment before the old segments are
        dropped; a stop in between leaves entries twice, which readers
        tolerate (they take the furthest phase and the latest entry).
        """
        spark = self.wh.spark
        tag = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = self.wh.scratch("log-rewrite", tag)
        rows.drop("segment").write.mode("overwrite").parquet(path)
        old = partition_values(spark, self.name, "segment")
        self._append(spark.read.parquet(path).withColumn("segment", F.lit(f"compact-{tag}")))
        drop_partitions(spark, self.name, "segment", old)


#: The staging table whose rows become the rows of each model.
STAGED_ROWS = {
    M.DIM_CUSTOMERS.name: "stg_customers_dataset",
    M.DIM_SELLERS.name: "stg_sellers_dataset",
    M.DIM_GEOLOCATION.name: "stg_geolocation_dataset",
    M.DIM_PRODUCT_CATEGORY_TRANSLATION.name: "stg_product_category_name_translation_dataset",
    M.DIM_PRODUCTS.name: "stg_products_dataset",
    M.ORDERS_FACT.name: "stg_orders_dataset",
    M.ORDER_ITEMS_FACT.name: "stg_order_items_dataset",
    M.ORDER_PAYMENTS_FACT.name: "stg_order_payments_dataset",
    M.ORDERS_REVIEWS_FACT.name: "stg_order_reviews_dataset",
}


def full_result(
    model: Model,
    wh: Warehouse,
    run_ts: datetime,
    only: Callable[[DataFrame], DataFrame] = lambda staged: staged,
) -> DataFrame:
    """The model's result over the current staging tables (and updated dimensions).

    ``only`` picks the staged rows to work on, before any ranking or lookup.
    """
    staged = only(wh.staging(STAGED_ROWS[model.name]))
    if model is M.DIM_CUSTOMERS:
        return M.build_dim_customers(staged)
    if model is M.DIM_SELLERS:
        return M.build_dim_sellers(staged)
    if model is M.DIM_GEOLOCATION:
        return M.build_dim_geolocation(staged)
    if model is M.DIM_PRODUCT_CATEGORY_TRANSLATION:
        return M.build_dim_product_category_translation(wh.spark, staged, run_ts)
    if model is M.DIM_PRODUCTS:
        return M.build_dim_products(staged, wh.mart(M.DIM_PRODUCT_CATEGORY_TRANSLATION.name))
    if model is M.ORDERS_FACT:
        return M.build_orders_fact(staged, wh.mart(M.DIM_CUSTOMERS.name))
    if model is M.ORDER_ITEMS_FACT:
        return M.build_order_items_fact(staged)
    if model is M.ORDER_PAYMENTS_FACT:
        return M.build_order_payments_fact(staged)
    if model is M.ORDERS_REVIEWS_FACT:
        return M.build_orders_reviews_fact(staged)
    raise KeyError(model.name)


def new_rows(model: Model, wh: Warehouse, run_ts: datetime, mark: int | None = None) -> DataFrame:
    """What an update adds to the stored table, from the staged rows that can matter alone.

    Stored keys, and rows up to the mark, are left out before rows are ranked:
    a key keeps its latest row, so no earlier one can win over a row after the
    mark.
    """
    stored = read_model(wh, model)
    if model.rule == NEW_KEYS:
        return full_result(model, wh, run_ts, lambda staged: with_new_keys(staged, stored, model.key[0]))
    if model.rule == NEW_NAMES:
        names = stored.select(*model.key)
        return full_result(model, wh, run_ts).join(names, list(model.key), "left_anti")
    kind = stored.schema[model.high_water].dataType
    return full_result(model, wh, run_ts, lambda staged: after_mark(staged, model.high_water, mark, kind))


def read_model(wh: Warehouse, model: Model) -> DataFrame:
    """A mart table in the model's column order, without helper columns."""
    return wh.mart(model.name).select(*model.columns)


def high_water_mark(stored: DataFrame, column: str) -> int | None:
    """Largest stored value of ``column`` as days (dates) or microseconds (timestamps)
    since the epoch; None for an empty table or all NULLs."""
    dtype = stored.schema[column].dataType
    top = F.max(column)
    value = F.unix_date(top) if isinstance(dtype, T.DateType) else F.unix_micros(top)
    return stored.agg(value).first()[0]


def partition_values(spark: SparkSession, name: str, column: str) -> list[str]:
    """Non-NULL values of a partition column, from the catalog (no data is read)."""
    prefix = f"{column}="
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        for part in row[0].split("/"):
            if part.startswith(prefix) and part[len(prefix):] != "__HIVE_DEFAULT_PARTITION__":
                out.append(part[len(prefix):])
    return out


def stored_mark(spark: SparkSession, name: str, model: Model) -> int | None:
    """The stored high-water mark, reading only the newest partition.

    The partition column is the UTC date of the mark column (or the mark
    column itself), so the largest value lies in the largest partition.
    """
    part = model.layout.partition
    days = partition_values(spark, name, part)
    if not days:
        return None
    newest = max(date.fromisoformat(d) for d in days)
    stored = spark.table(name)
    mark = high_water_mark(stored.where(F.col(part) == F.lit(newest)), model.high_water)
    # An emptied newest partition left behind by another writer: scan it all.
    return mark if mark is not None else high_water_mark(stored, model.high_water)


def mark_literal(mark: int | None, dtype: T.DataType):
    """The column literal of a mark returned by :func:`high_water_mark`."""
    if mark is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(int(mark)))
    return F.timestamp_micros(F.lit(int(mark)))


def after_mark(staged: DataFrame, column: str, mark: int | None, kind: T.DataType) -> DataFrame:
    """Rows strictly after the mark; nothing when there is no mark.

    ``kind`` is the mark's type: a date rules out the whole of its UTC day.
    """
    if mark is None:
        return staged.limit(0)
    first = (mark + 1) * MICROS_PER_DAY if isinstance(kind, T.DateType) else mark + 1
    return staged.where(F.col(column) >= F.timestamp_micros(F.lit(first)))


class SeveralMatches(ValueError):
    """Several new rows would replace one stored row, so that the outcome is open."""


def _check_single_match(delta: DataFrame, stored: DataFrame, key: list[str], table: str) -> None:
    """Fail when several new rows share a key that a stored row holds."""
    repeated = delta.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if repeated.limit(1).count() == 0:
        return
    several = repeated.join(stored.select(*key).distinct(), key, "left_semi").limit(1).collect()
    if several:
        raise SeveralMatches(f"{table}: several new rows match one stored row: {several[0].asDict()}")


class MartBuilder:
    """Runs the nine models against one warehouse for one run timestamp."""

    def __init__(
        self,
        wh: Warehouse,
        run_ts: datetime,
        *,
        full_refresh: bool = False,
        on_step: Callable[[str, str], None] | None = None,
        run_kind: str | None = None,
        parallelism: int = 4,
    ) -> None:
        self.wh = wh
        self.spark: SparkSession = wh.spark
        self.run_ts = run_ts
        self.full_refresh = full_refresh
        self.run_id = run_id_of(run_ts, run_kind or ("full" if full_refresh else "build"))
        self.log = BuildLog(wh)
        self.on_step = on_step
        self.parallelism = max(1, parallelism)
        #: Tables with the scratch folders written for them here, and the leases held.
        self._made: set[tuple[str, str]] = set()
        self._leases: dict[str, Lease] = {}

    def _record(self, table: str, phase: str, *args, **kwargs) -> None:
        """Log a phase, then tell the progress callback (which may stop the run)."""
        self._leases[table].check()
        self.log.record(table, self.run_id, phase, *args, **kwargs)
        if self.on_step is not None:
            self.on_step(table, phase)

    def scratch(self, table: str, what: str) -> str:
        return self.wh.scratch("runs", self.run_id, table, what)

    def materialize(self, df: DataFrame, table: str, what: str) -> int:
        """Write rows to this run's scratch folder (replacing what lies there); rows written."""
        path = self.scratch(table, what)
        out, obs = counted(df)
        self._made.add((table, path))
        out.write.mode("overwrite").parquet(path)
        return int(obs.get["rows"])

    def _clear_scratch(self, table: str) -> None:
        """Remove what this builder itself wrote to scratch for a table."""
        for made in [m for m in self._made.copy() if m[0] == table]:
            remove_folder(self.spark, made[1])
            self._made.discard(made)

    def run(self, models: tuple[Model, ...] = MODELS) -> DataFrame:
        """Build the models, independent ones as concurrent Spark jobs.

        Categories are built before products and customers before orders;
        everything else has no order. A failing model stops the run after
        the models already started have finished.
        """
        self.wh.create()
        self.log.compact()
        done: dict[str, tuple[str, int, int]] = {}
        for wave in build_waves(models):
            if self.parallelism == 1 or len(wave) == 1:
                done.update((m.name, self.build(m)) for m in wave)
                continue
            with ThreadPoolExecutor(max_workers=min(self.parallelism, len(wave))) as pool:
                futures = {m.name: pool.submit(self.build, m) for m in wave}
            done.update((name, f.result()) for name, f in futures.items())
        report = [done[m.name] for m in models]
        return self.spark.createDataFrame(report, BUILD_REPORT_SCHEMA)

    # --- one model -----------------------------------------------------
    @contextmanager
    def owning(self, table: str) -> Iterator[None]:
        """Hold the table's lease; no other writer touches the table meanwhile."""
        with lease(self.spark, self.wh.scratch("leases", table)) as self._leases[table]:
            name = self.wh.mart_name(table)
            if self.wh.exists(name):
                # Another application may have written it.
                self.spark.catalog.refreshTable(name)
            yield

    def build(self, model: Model) -> tuple[str, int, int]:
        with self.owning(model.name):
            entry = self.log.latest(model.name, self.run_id)
            if entry is not None and entry.phase == COMMITTED:
                return model.name, entry.rows_written, entry.rows_total
            name = self.wh.mart_name(model.name)
            if self.full_refresh or not (self.wh.exists(name) and self.log.ever_committed(model.name)):
                return self._first_build(model, name)
            self.finish_others(model, name)
            return self._update(model, name, entry)

    def finish_others(self, model: Model, name: str) -> None:
        """Finish the runs that their writers left half-way, or close those whose scratch data is gone."""
        for run_id in self.log.unfinished(model.name, self.run_id):
            abandoned = copy.copy(self)
            abandoned.run_id = run_id
            entry = self.log.latest(model.name, run_id)
            folder = "rewrite" if model.rule == HIGH_WATER or REWRITTEN in entry.detail else "delta"
            if entry.rows_written and not folder_exists(self.spark, f"{abandoned.scratch(model.name, folder)}/_SUCCESS"):
                # What it had published stays; the rest is new to this run again.
                self.log.record(model.name, run_id, ABANDONED, 0, self.spark.table(name).count())
            else:
                abandoned._update(model, name, entry)

    def _update(self, model: Model, name: str, entry: _LogEntry | None) -> tuple[str, int, int]:
        if entry is not None and REWRITTEN in entry.detail:
            return self.publish_rewritten(model, name, entry)
        if model.rule == HIGH_WATER:
            return self._upsert(model, name, entry)
        return self._insert_new(model, name, entry)

    def rewrite_files(self, model: Model, rows: DataFrame, order: Sequence[str]) -> tuple[str, int, int]:
        """Replace the partitions in ``rows`` by the same rows, one file per value of ``_file``."""
        name = self.wh.mart_name(model.name)
        total = self._stored_rows(model, name)
        written = self.materialize(rows, model.name, "rewrite")
        detail = {REWRITTEN: list(order), "stored_before": total}
        self._record(model.name, PREPARED, written, detail=detail)
        return self.publish_rewritten(model, name, _LogEntry(PREPARED, written, None, detail))

    def publish_rewritten(self, model: Model, name: str, entry: _LogEntry) -> tuple[str, int, int]:
        part = model.layout.partition
        self._record(model.name, PUBLISHING, entry.rows_written)
        rows = self.spark.read.parquet(self.scratch(model.name, "rewrite"))
        tasks = write_parallelism(self.spark, entry.rows_written)
        arranged = rows.repartition(tasks, part, "_file").sortWithinPartitions(part, *entry.detail[REWRITTEN])
        replace_partitions(self.spark, name, arranged)
        return self._commit(model, name, 0, entry.detail["stored_before"])

    def _commit(self, model: Model, name: str, written: int, total: int) -> tuple[str, int, int]:
        self._record(model.name, COMMITTED, written, total)
        self._clear_scratch(model.name)
        return model.name, written, total

    def _first_build(self, model: Model, name: str) -> tuple[str, int, int]:
        rows = full_result(model, self.wh, self.run_ts)
        staged = self.wh.staging(STAGED_ROWS[model.name]).count()
        total = replace_table(self.spark, name, rows, model, staged, self.wh.buckets.get(model.name))
        return self._commit(model, name, total, total)

    def _stored_rows(self, model: Model, name: str) -> int:
        """Rows of a committed table: its last committed total, or a count."""
        total = self.log.last_total(model.name)
        return total if total is not None else self.spark.table(name).count()

    def _insert_new(self, model: Model, name: str, entry: _LogEntry | None) -> tuple[str, int, int]:
        path = self.scratch(model.name, "delta")
        if entry is None:
            delta = new_rows(model, self.wh, self.run_ts)
            written = self.materialize(delta.select(*model.columns), model.name, "delta")
            before = self._stored_rows(model, name)
            self._record(model.name, PREPARED, written, detail={"stored_before": before})
            entry = _LogEntry(PREPARED, written, None, {"stored_before": before})
        total = entry.detail["stored_before"] + entry.rows_written
        if entry.rows_written:
            delta = self.spark.read.parquet(path)
            if entry.phase == PUBLISHING:
                # An earlier attempt may have appended part of the delta. No
                # delta key was stored before it, so the stored rows with a
                # delta key are exactly what it appended: append the rest.
                keys = delta.select(*model.key).distinct()
                present = read_model(self.wh, model).join(keys, list(model.key), "left_semi")
                delta = delta.exceptAll(present)
            self._record(model.name, PUBLISHING, entry.rows_written)
            append_rows(self.spark, name, delta, model, entry.rows_written)
        return self._commit(model, name, entry.rows_written, total)

    def _upsert(self, model: Model, name: str, entry: _LogEntry | None) -> tuple[str, int, int]:
        part = model.layout.partition
        key = list(model.key)
        path = self.scratch(model.name, "rewrite")
        if entry is None:
            entry = self._prepare_upsert(model, name)
        total = entry.detail["stored_before"] + entry.rows_written - entry.detail["replaced"]
        if entry.rows_written:
            self._record(model.name, PUBLISHING, entry.rows_written)
            rewrite = self.spark.read.parquet(path)
            overwrite_partitions(self.spark, name, rewrite.select(*model.columns), model)
            drop_partitions(self.spark, name, part, entry.detail.get("emptied", []))
        return self._commit(model, name, entry.rows_written, total)

    def _prepare_upsert(self, model: Model, name: str) -> _LogEntry:
        """Write the new content of every partition the delta touches to scratch.

        Touched partitions are those of the new rows and those of the stored
        rows they replace; the new content is the touched partitions' stored
        rows minus the replaced ones, plus the new rows. Partitions left
        empty (a replaced row moved out) are recorded to be dropped.
        """
        part = model.layout.partition
        key = list(model.key)
        stored = self.spark.table(name)
        mark = stored_mark(self.spark, name, model)
        delta = with_partition_column(new_rows(model, self.wh, self.run_ts, mark), model.layout)
        written = self.materialize(delta.select(*table_columns(model)), model.name, "delta")
        delta = self.spark.read.parquet(self.scratch(model.name, "delta"))
        detail: dict = {"mark": mark, "stored_before": self._stored_rows(model, name)}
        if written == 0:
            detail.update(replaced=0, emptied=[])
            self._record(model.name, PREPARED, 0, detail=detail)
            return _LogEntry(PREPARED, 0, None, detail)
        _check_single_match(delta, stored, key, model.name)
        delta_keys = delta.select(*key).distinct()
        replaced_n = self.materialize(
            stored.join(delta_keys, key, "left_semi").select(*key, part), model.name, "replaced"
        )
        replaced = self.spark.read.parquet(self.scratch(model.name, "replaced"))
        # A stored key that repeats is replaced row by row, by copies of its new row.
        matched = replaced.select(*key)
        written += replaced_n - matched.distinct().count()
        delta = delta.join(matched, key, "left").select(*table_columns(model))
        touched = set(distinct_values(replaced, part)) | set(distinct_values(delta, part))
        in_touched = F.col(part).isin([v for v in touched if v is not None])
        if None in touched:
            in_touched = in_touched | F.col(part).isNull()
        kept = stored.where(in_touched).join(delta_keys, key, "left_anti")
        self.materialize(kept.select(*table_columns(model)).unionByName(delta), model.name, "rewrite")
        content = self.spark.read.parquet(self.scratch(model.name, "rewrite"))
        emptied = touched - set(distinct_values(content, part))
        detail.update(
            replaced=replaced_n,
            emptied=sorted((None if v is None else str(v)) for v in emptied if v is not None)
            + ([None] if None in emptied else []),
        )
        self._record(model.name, PREPARED, written, detail=detail)
        return _LogEntry(PREPARED, written, None, detail)


def build_mart(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Build missing mart tables and update existing ones; rows written and total per table."""
    return MartBuilder(wh, run_ts).run()


def full_refresh(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Discard the nine mart tables and build each from scratch; row count per table."""
    wh.create()
    names = [m.name for m in MODELS]
    for m in MODELS:
        wh.spark.sql(f"DROP TABLE IF EXISTS {wh.mart_name(m.name)}")
    BuildLog(wh).forget(names)
    report = MartBuilder(wh, run_ts, full_refresh=True).run()
    return report.select("table_name", F.col("rows_total").alias("row_count"))
