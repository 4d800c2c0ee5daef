"""The daily refresh: ingest, build, check, as one Spark application.

Checks run after the mart is written and never block or undo a write; the
report is returned, and violations raise only when the caller asks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.plans.build import COMMITTED, BuildLog, MartBuilder, SeveralMatches, read_model, run_id_of
from tidemart.plans.models import MODELS, MODELS_BY_NAME
from tidemart.plans.quality import MART_SUITE, STAGING_SUITE, raise_on_failures, run_suite
from tidemart.schemas import STAGING_TABLES
from tidemart.sources.ingest import Reader, ingest_all
from tidemart.sources.warehouse import Warehouse


def staging_reader(wh: Warehouse) -> Callable[[str], DataFrame]:
    return lambda table: wh.staging(table)


def mart_reader(wh: Warehouse) -> Callable[[str], DataFrame]:
    return lambda table: read_model(wh, MODELS_BY_NAME[table])


def suite_staging(wh: Warehouse) -> DataFrame:
    """The 42 staging checks, one report row each."""
    return run_suite(wh.spark, staging_reader(wh), STAGING_SUITE)


def suite_mart(wh: Warehouse) -> DataFrame:
    """The 40 mart checks and the two order-fact assertions, one report row each."""
    return run_suite(wh.spark, mart_reader(wh), MART_SUITE)


def run_checks(wh: Warehouse, *, fail_on_violations: bool = False) -> DataFrame:
    """All 84 checks on the tables as they stand; nothing is written."""
    report = run_suite(
        wh.spark,
        lambda t: wh.staging(t) if t.startswith("stg_") else mart_reader(wh)(t),
        STAGING_SUITE + MART_SUITE,
    )
    return raise_on_failures(report) if fail_on_violations else report


def refresh(
    wh: Warehouse,
    read: Reader,
    run_ts: datetime,
    *,
    fail_on_violations: bool = False,
    on_step: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Ingest all sources, build or update the mart, then run every check.

    Started again with the same ``run_ts`` after a stop, the refresh resumes
    and ends in the tables and report of one uninterrupted run.
    """
    ingest_all(wh, read)
    if on_step is not None:
        on_step("staging", "committed")
    MartBuilder(wh, run_ts, on_step=on_step).run()
    return run_checks(wh, fail_on_violations=fail_on_violations)


def refresh_changes(wh: Warehouse, read: Reader, run_ts: datetime) -> DataFrame:
    """Refresh, and report per mart table what that changed.

    ``rows_before`` and ``rows_after`` are row counts and ``rows_replaced`` the
    stored rows that new ones took the place of. If several new rows match one
    stored order, the order fact stays as it was and ``updated`` is false for
    it; the other tables are updated all the same, and the checks wait for the
    next complete run.
    """
    wh.create()
    before = {m.name: read_model(wh, m).count() if wh.exists(wh.mart_name(m.name)) else 0 for m in MODELS}
    try:
        refresh(wh, read, run_ts)
    except SeveralMatches:
        pass
    log, run_id = BuildLog(wh), run_id_of(run_ts)
    rows = []
    for m in MODELS:
        entry = log.latest(m.name, run_id)
        updated = entry is not None and entry.phase == COMMITTED
        replaced = entry.detail.get("replaced", 0) if updated else 0
        rows.append((m.name, before[m.name], read_model(wh, m).count(), replaced, updated))
    return wh.spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_after long, rows_replaced long, updated boolean"
    )


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each staging and each mart table."""
    tables = {t.name: wh.staging(t.name) for t in STAGING_TABLES} | {m.name: read_model(wh, m) for m in MODELS}
    rows = [(name, table.count()) for name, table in tables.items()]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def mart_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each mart table, in build order."""
    rows = [(m.name, read_model(wh, m).count()) for m in MODELS]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def snapshot_mart(wh: Warehouse, tag: str) -> dict[str, str]:
    """Copy every mart table to the scratch folder; returns the copies' paths."""
    paths = {}
    for m in MODELS:
        path = wh.scratch("snapshots", tag, m.name)
        read_model(wh, m).write.mode("overwrite").parquet(path)
        paths[m.name] = path
    return paths


def compare_with_snapshot(wh: Warehouse, paths: dict[str, str]) -> DataFrame:
    """Per mart table: rows before and after, and whether it is unchanged as a bag of rows."""
    rows = []
    for m in MODELS:
        before = wh.spark.read.parquet(paths[m.name]).select(*m.columns)
        after = read_model(wh, m)
        n_before, n_after = before.count(), after.count()
        same = (
            n_before == n_after
            and before.exceptAll(after).limit(1).count() == 0
            and after.exceptAll(before).limit(1).count() == 0
        )
        rows.append((m.name, n_before, n_after, same))
    return wh.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, unchanged boolean"
    ).select("table_name", "rows_before", "rows_after", F.col("unchanged"))
