"""Copy source tables into typed staging tables.

A source is anything that yields a DataFrame per table name: Parquet (or
another file format) in a folder, or a relational database read over JDBC
in parallel ranges (:mod:`tidemart.sources.jdbc`). Each table is read whole,
its column names lower-cased, decimal coordinates cast to double, and
conformed to its fixed staging schema; then the staging table is replaced.

Each staging table has two folders and reads one of them. A copy is written once,
to the other folder, and the catalog entry is switched to it when all rows have
arrived: a NULL in a required column, a zip prefix that is not a number, a source
that breaks off or a killed job leave the previous copy in place. A query over the
previous copy can go on until the copy after this one begins.

A source that can tell its version (files by their names, sizes and times) is not
copied again while that stays the same. Tables are copied independently; when one
fails the others are still copied and the job reports the failure at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.columns import parse_zip
from tidemart.schemas import STAGING_BY_SOURCE, STAGING_TABLES, ZIP_COLUMNS, StagingTable
from tidemart.sources.leases import lease
from tidemart.sources.tables import counted
from tidemart.sources.warehouse import Warehouse

INGEST_REPORT_SCHEMA = "source_table string, staging_table string, rows bigint"
SCHEMA_REPORT_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, required boolean"
)

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class FileSource:
    """Source tables stored as ``<root>/<table>.<suffix>`` files or folders."""

    root: str
    fmt: str = "parquet"
    suffix: str = "parquet"

    def __call__(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.{self.suffix}"

    def version(self, spark: SparkSession, table: str) -> str:
        """A digest of the names, sizes and modification times of a table's files."""
        # The content column is not selected, so no file is opened.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self._path(table))
        each = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))
        listing = files.select(F.sha2(each, 256).alias("file")).agg(F.sort_array(F.collect_list("file")).alias("files"))
        return listing.select(F.sha2(F.concat_ws(",", F.lit(self.fmt), "files"), 256)).first()[0]


class IngestError(RuntimeError):
    """One or more source tables could not be copied."""


def lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def decimals_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, only when all of them are present."""
    if not all(c in df.columns for c in columns):
        return df
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def _utc_instant(c: Column, dtype: T.DataType) -> Column:
    """A timestamp column as an instant; wall-clock values are read as UTC."""
    if isinstance(dtype, T.TimestampNTZType):
        seconds = F.date_part(F.lit("SECOND"), c)
        return F.make_timestamp(
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC")
        )
    return c.cast("timestamp")


def conform(df: DataFrame, table: StagingTable) -> DataFrame:
    """Select and type the staging columns; fail on NULL required values or bad zips."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    missing = [c for c in table.columns if c not in types]
    if missing:
        raise IngestError(f"{table.source}: missing columns {missing}")
    out = []
    for name, dtype in table.fields:
        c = F.col(name)
        if name in ZIP_COLUMNS:
            c = parse_zip(c, name)
        elif isinstance(dtype, T.TimestampType):
            c = _utc_instant(c, types[name])
        else:
            c = c.cast(dtype)
        if name in table.required:
            c = F.when(F.col(name).isNotNull(), c).otherwise(
                F.raise_error(F.lit(f"{table.source}: NULL in required column {name}"))
            )
        out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def create_staging(wh: Warehouse, tables: Sequence[StagingTable] = STAGING_TABLES) -> None:
    """Create the staging database and its empty typed tables, if absent."""
    wh.create()
    for t in tables:
        cols = ", ".join(
            f"{c} {dtype.simpleString()}"
            + (" COMMENT 'required'" if c in t.required else "")
            for c, dtype in t.fields
        )
        props = {
            "tidemart.layer": "staging",
            "tidemart.source": t.source,
            "tidemart.required": ",".join(t.required),
        }
        prop_sql = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
        wh.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.staging_name(t.name)} ({cols}) USING parquet "
            f"COMMENT 'Staging copy of source table {t.source}: {t.description}' "
            f"TBLPROPERTIES ({prop_sql})"
        )


def staging_schema_report(wh: Warehouse) -> DataFrame:
    """One row per staging column, read back from the catalog."""
    rows = []
    for t in STAGING_TABLES:
        name = wh.staging_name(t.name)
        props = {r.key: r.value for r in wh.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        required = set(filter(None, props.get("tidemart.required", "").split(",")))
        for pos, col in enumerate(wh.spark.catalog.listColumns(name), start=1):
            rows.append((t.name, col.name, pos, col.dataType, col.name in required))
    return wh.spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


#: Table properties that say what a staging table holds.
VERSION, ROWS = "tidemart.copied.version", "tidemart.copied.rows"


def _set_copied(wh: Warehouse, name: str, version: str, rows: int) -> None:
    wh.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{VERSION}'='{version}', '{ROWS}'='{rows}')")


def point_to(wh: Warehouse, name: str, folder: str) -> None:
    """Let a staging table read ``folder`` from now on; whatever was copied before no longer counts."""
    _set_copied(wh, name, "", 0)
    wh.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    wh.spark.catalog.refreshTable(name)


def ingest_table(wh: Warehouse, read: Reader, source: str) -> int:
    """Copy one source table into its staging table; return its rows.

    Nothing is copied if the source has a version and the table holds it.
    """
    table = STAGING_BY_SOURCE[source]
    name = wh.staging_name(table.name)
    if not wh.exists(name):
        create_staging(wh, [table])
    with lease(wh.spark, wh.scratch("leases", f"{wh.staging_db}.{table.name}")) as held:
        properties = {r.key: r.value for r in wh.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        version = read.version(wh.spark, source) if hasattr(read, "version") else ""
        if version and version == properties.get(VERSION):
            return int(properties[ROWS])
        raw = decimals_to_double(
            lower_case_names(read(wh.spark, source)), ("geolocation_lat", "geolocation_lng")
        )
        typed, seen = counted(conform(raw, table))
        folders = [f"{wh.staging_folder(table.name)}-{side}" for side in ("a", "b")]
        idle = folders[wh.location_of(name).endswith(folders[0].rsplit("/", 1)[-1])]
        try:
            typed.write.mode("overwrite").parquet(idle)
        except PySparkException as exc:
            raise IngestError(f"{table.source}: copy failed, the previous one stays: {exc}") from exc
        held.check()
        point_to(wh, name, idle)
        rows = int(seen.get["rows"])
        _set_copied(wh, name, version, rows)
        return rows


def ingest_all(
    wh: Warehouse,
    read: Reader,
    sources: Sequence[str] | None = None,
    *,
    parallelism: int = 3,
) -> DataFrame:
    """Copy each source table into staging; rows copied per table.

    Tables are copied by concurrent Spark jobs; a failing table does not
    stop the others, and the job raises :class:`IngestError` at the end.
    """
    sources = list(sources or [t.source for t in STAGING_TABLES])
    create_staging(wh, [STAGING_BY_SOURCE[s] for s in sources])

    def copy(source: str) -> tuple[str, int | None, Exception | None]:
        try:
            return source, ingest_table(wh, read, source), None
        except Exception as exc:  # reported together below
            return source, None, exc

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(copy, sources))
    failed = {s: e for s, _, e in results if e is not None}
    if failed:
        detail = "; ".join(f"{s}: {e}" for s, e in failed.items())
        raise IngestError(f"{len(failed)} of {len(sources)} tables failed: {detail}")
    report = [(s, STAGING_BY_SOURCE[s].name, n) for s, n, _ in results]
    return wh.spark.createDataFrame(report, INGEST_REPORT_SCHEMA)
