"""Where the incrementally updated mart has moved away from a full rebuild.

The update rules never touch stored rows of most tables and drop late rows, so
over time the mart differs from what a rebuild would give. The report lists
the keys; it repairs nothing.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.plans import models as M
from tidemart.plans.build import MartBuilder, read_model
from tidemart.sources.warehouse import Warehouse

# Tables that keep one of several rows per key: only the value that decides
# which one is compared, since rows that tie on it are equally right.
DECIDING_VALUE = {
    M.DIM_GEOLOCATION.name: "geolocation_lat",
    M.ORDER_ITEMS_FACT.name: "shipping_limit_date",
    M.ORDER_PAYMENTS_FACT.name: "payment_value",
    M.ORDERS_REVIEWS_FACT.name: "review_creation_date",
}
STAMP = "processed_at"


def rebuilt_beside(wh: Warehouse, run_ts: datetime) -> Warehouse:
    """A full build over the same staging tables, in a new mart database of its own.

    The caller drops that database when it is no longer needed.
    """
    beside = wh.with_databases(wh.staging_db, Warehouse.fresh(wh.spark).mart_db).create()
    MartBuilder(beside, run_ts).run()
    return beside


def table_drift(model: M.Model, updated: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys of one table that only one side has, or whose sets of values differ.

    ``table_name``, ``key`` (its columns joined by a space) and ``problem``:
    'missing' if only the rebuild has the key, 'extra' if only the updated
    table has it, else 'stale'. NULL equals NULL. Equal rows are merged before
    the shuffle, and no key's rows are gathered.
    """
    deciding = DECIDING_VALUE.get(model.name)
    values = [deciding] if deciding else [c for c in model.columns if c != STAMP]

    def side(rows: DataFrame, name: str) -> DataFrame:
        key = F.concat_ws(" ", *[F.col(c).cast("string") for c in model.key])
        return rows.select(key.alias("key"), F.struct(*values).alias("row"), F.lit(name == "updated").alias("updated"))

    rows = side(updated, "updated").unionByName(side(rebuilt, "rebuilt"))
    per_row = rows.groupBy("key", "row").agg(
        F.bool_or("updated").alias("updated"), F.bool_or(~F.col("updated")).alias("rebuilt")
    )
    per_key = per_row.groupBy("key").agg(
        F.bool_or("updated").alias("updated"),
        F.bool_or("rebuilt").alias("rebuilt"),
        F.bool_or(F.col("updated") != F.col("rebuilt")).alias("differs"),
    )
    problem = F.when(~F.col("updated"), "missing").when(~F.col("rebuilt"), "extra").otherwise("stale")
    return per_key.where("differs").select(F.lit(model.name).alias("table_name"), "key", problem.alias("problem"))


def mart_drift(updated: Warehouse, rebuilt: Warehouse) -> DataFrame:
    """``table_drift`` of all nine mart tables."""
    parts = [table_drift(m, read_model(updated, m), read_model(rebuilt, m)) for m in M.MODELS]
    return reduce(DataFrame.unionByName, parts)
