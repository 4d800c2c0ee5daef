"""The two catalog databases the pipeline works in, and its scratch folder.

* **staging**: one typed copy of each source table (``stg_<source>``),
  replaced on every ingest;
* **mart**: the five dimensions and four facts, kept up to date
  incrementally, plus a small build log that makes a run resumable.

Tables are Parquet tables in the session catalog, at the database location
(the catalog's warehouse folder unless one is given). Intermediate results
that must survive executor loss or a restart are written under the shared
folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_SEGMENT = re.compile(r"^[A-Za-z0-9_=.-]+$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. A local session that names none gets a
    ``_checkpoints`` folder under the catalog warehouse; on a cluster that
    folder might be one machine's own, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@dataclass(frozen=True)
class Warehouse:
    """Names and places of the staging and mart databases.

    ``buckets`` overrides, per mart table, the bucket count a bucketed table
    is created with (size it to the table: a bucket should stay a few
    hundred megabytes per file).
    """

    spark: SparkSession
    staging_db: str = "raw_ecommerce"
    mart_db: str = "mod_ecommerce"
    location: str | None = None
    buckets: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _check_ident(self.staging_db)
        _check_ident(self.mart_db)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "tidemart") -> Warehouse:
        """A warehouse with new, unused database names, for one-off jobs."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{prefix}_stg_{tag}", f"{prefix}_mart_{tag}")

    def with_databases(self, staging_db: str, mart_db: str) -> Warehouse:
        return Warehouse(self.spark, staging_db, mart_db, self.location, self.buckets)

    # --- databases -----------------------------------------------------
    def create(self) -> Warehouse:
        for db, comment in (
            (self.staging_db, "Typed copies of the marketplace source tables"),
            (self.mart_db, "Star schema of the marketplace, maintained incrementally"),
        ):
            where = f" LOCATION '{self.location.rstrip('/')}/{db}.db'" if self.location else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} COMMENT '{comment}'{where}")
        return self

    def staging_name(self, table: str) -> str:
        return f"{self.staging_db}.{_check_ident(table)}"

    def mart_name(self, table: str) -> str:
        return f"{self.mart_db}.{_check_ident(table)}"

    def exists(self, qualified: str) -> bool:
        return self.spark.catalog.tableExists(qualified)

    def staging(self, table: str) -> DataFrame:
        """A staging table as it is now: a stream may have added files since it was last read."""
        self.spark.catalog.refreshTable(self.staging_name(table))
        return self.spark.table(self.staging_name(table))

    def staging_folder(self, table: str) -> str:
        """Where the folders of a staging table begin."""
        return f"{self.spark.catalog.getDatabase(self.staging_db).locationUri.rstrip('/')}/{_check_ident(table)}"

    def location_of(self, qualified: str) -> str:
        """The folder a table reads, from the catalog."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'")
        return described.first()["data_type"].rstrip("/")

    def mart(self, table: str) -> DataFrame:
        return self.spark.table(self.mart_name(table))

    # --- scratch -------------------------------------------------------
    def scratch(self, *parts: str) -> str:
        """A folder under the shared checkpoint folder, private to this mart."""
        for p in parts:
            if not _SEGMENT.match(p):
                raise ValueError(f"not a plain path segment: {p!r}")
        return "/".join([checkpoint_root(self.spark), "tidemart", self.mart_db, *parts])
