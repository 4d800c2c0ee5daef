"""Data-quality checks on the staging and mart tables.

A check passes when it finds no violations. The declared suites are:

* staging (42): 31 not-null, 5 unique and 6 inclusive-range checks;
* mart (42): 33 not-null and 7 unique checks, plus two assertions on the
  order fact: no order id in several rows (NULL counted as a value) and no
  order whose customer is ``NOT IN`` the customer dimension.

Checks of one table are fused so the table is read once: row checks
(NULLs, ranges) are ``count_if`` aggregates, and when the table also has a
uniqueness check they are computed inside the same grouping by that column,
whose partial aggregation collapses a hot value before the shuffle. Only one
small row of counts per table reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.joins import not_in

NOT_NULL = "not_null"
UNIQUE = "unique"
BETWEEN = "expect_column_values_to_be_between"
UNIQUE_ORDERS = "assert_unique_orders"
MISSING_CUSTOMERS = "missing_customers_test"

REPORT_SCHEMA = (
    "table_name string, column_name string, check_name string, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str
    min_value: float | None = None
    max_value: float | None = None

    def violation(self) -> Column:
        """Row-level violation as a boolean column (row checks only)."""
        c = F.col(self.column)
        if self.name == NOT_NULL:
            return c.isNull()
        if self.name == BETWEEN:
            bad = F.lit(False)
            if self.min_value is not None:
                bad = bad | (c < F.lit(self.min_value))
            if self.max_value is not None:
                bad = bad | (c > F.lit(self.max_value))
            return c.isNotNull() & bad
        raise ValueError(self.name)


def _suite(spec: Sequence[tuple[str, Sequence[tuple]]]) -> tuple[Check, ...]:
    out = []
    for table, checks in spec:
        for c in checks:
            out.append(Check(table, *c))
    return tuple(out)


STAGING_SUITE = _suite(
    [
        (
            "stg_customers_dataset",
            [
                ("customer_id", UNIQUE),
                ("customer_id", NOT_NULL),
                ("customer_unique_id", NOT_NULL),
                ("customer_city", NOT_NULL),
                ("customer_state", NOT_NULL),
            ],
        ),
        (
            "stg_geolocation_dataset",
            [
                ("geolocation_zip_code_prefix", NOT_NULL),
                ("geolocation_lat", NOT_NULL),
                ("geolocation_lng", NOT_NULL),
                ("geolocation_city", NOT_NULL),
                ("geolocation_state", NOT_NULL),
            ],
        ),
        (
            "stg_order_items_dataset",
            [
                ("order_id", NOT_NULL),
                ("product_id", NOT_NULL),
                ("seller_id", NOT_NULL),
                ("price", NOT_NULL),
                ("price", BETWEEN, 0, None),
                ("freight_value", NOT_NULL),
                ("freight_value", BETWEEN, 0, None),
            ],
        ),
        (
            "stg_order_payments_dataset",
            [
                ("order_id", NOT_NULL),
                ("payment_type", NOT_NULL),
                ("payment_value", NOT_NULL),
                ("payment_value", BETWEEN, 0, None),
            ],
        ),
        (
            "stg_order_reviews_dataset",
            [
                ("review_id", NOT_NULL),
                ("order_id", NOT_NULL),
                ("review_score", NOT_NULL),
                ("review_score", BETWEEN, 1, 5),
                ("review_creation_date", NOT_NULL),
            ],
        ),
        (
            "stg_orders_dataset",
            [
                ("order_id", UNIQUE),
                ("order_id", NOT_NULL),
                ("customer_id", NOT_NULL),
                ("order_status", NOT_NULL),
                ("order_purchase_timestamp", NOT_NULL),
            ],
        ),
        (
            "stg_product_category_name_translation_dataset",
            [
                ("product_category_name", UNIQUE),
                ("product_category_name", NOT_NULL),
                ("product_category_name_english", NOT_NULL),
            ],
        ),
        (
            "stg_products_dataset",
            [
                ("product_id", UNIQUE),
                ("product_id", NOT_NULL),
                ("product_photos_qty", BETWEEN, 0, None),
                ("product_weight_g", BETWEEN, 0, None),
            ],
        ),
        (
            "stg_sellers_dataset",
            [
                ("seller_id", UNIQUE),
                ("seller_id", NOT_NULL),
                ("seller_city", NOT_NULL),
                ("seller_state", NOT_NULL),
            ],
        ),
    ]
)

MART_SUITE = _suite(
    [
        (
            "dim_product_category_translation",
            [
                ("product_category_id", UNIQUE),
                ("product_category_id", NOT_NULL),
                ("product_category_name", NOT_NULL),
                ("product_category_name_translated", NOT_NULL),
            ],
        ),
        (
            "dim_products",
            [
                ("product_id", UNIQUE),
                ("product_id", NOT_NULL),
                ("product_category_id", NOT_NULL),
                ("product_category_name", NOT_NULL),
            ],
        ),
        (
            "dim_customers",
            [
                ("customer_id", UNIQUE),
                ("customer_id", NOT_NULL),
                ("customer_unique_id", NOT_NULL),
                ("customer_city", NOT_NULL),
                ("customer_state", NOT_NULL),
            ],
        ),
        (
            "dim_sellers",
            [
                ("seller_id", UNIQUE),
                ("seller_id", NOT_NULL),
                ("seller_city", NOT_NULL),
                ("seller_state", NOT_NULL),
            ],
        ),
        (
            "dim_geolocation",
            [
                ("geolocation_zip_code_prefix", UNIQUE),
                ("geolocation_zip_code_prefix", NOT_NULL),
                ("geolocation_city", NOT_NULL),
                ("geolocation_state", NOT_NULL),
            ],
        ),
        (
            "orders_fact",
            [
                ("order_id", UNIQUE),
                ("order_id", NOT_NULL),
                ("customer_id", NOT_NULL),
                ("customer_unique_id", NOT_NULL),
                ("order_status", NOT_NULL),
                ("order_purchase_timestamp", NOT_NULL),
                ("order_id", UNIQUE_ORDERS),
                ("customer_id", MISSING_CUSTOMERS),
            ],
        ),
        (
            "orders_reviews_fact",
            [
                ("review_id", UNIQUE),
                ("review_id", NOT_NULL),
                ("order_id", NOT_NULL),
                ("review_score", NOT_NULL),
                ("review_creation_date", NOT_NULL),
            ],
        ),
        (
            "order_items_fact",
            [
                ("order_id", NOT_NULL),
                ("product_id", NOT_NULL),
                ("seller_id", NOT_NULL),
                ("price", NOT_NULL),
                ("freight_value", NOT_NULL),
            ],
        ),
        (
            "order_payments_fact",
            [
                ("order_id", NOT_NULL),
                ("payment_type", NOT_NULL),
                ("payment_value", NOT_NULL),
            ],
        ),
    ]
)

ROW_CHECKS = (NOT_NULL, BETWEEN)

TableReader = Callable[[str], DataFrame]


class MissingTableError(RuntimeError):
    """A checked table does not exist."""


# --- violations as DataFrames --------------------------------------------
def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found in more than one row, with their row count ``cnt``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Values in more than one row, NULL counted as one value, with ``cnt``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def out_of_range(
    df: DataFrame, column: str, min_value: float | None, max_value: float | None
) -> DataFrame:
    return df.where(Check("", column, BETWEEN, min_value, max_value).violation())


def missing_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer id is NOT IN the customer dimension (three-valued)."""
    return not_in(orders, customers, "customer_id").select("order_id")


# --- evaluation of a whole table --------------------------------------------
def _evaluate_table(
    df: DataFrame, checks: Sequence[Check], read: TableReader
) -> dict[Check, int]:
    """Failures per check: all row checks in one scan, each key check over its column alone.

    Row checks add up within each task, so only one row per task is shuffled;
    counting rows per key shuffles the keys and nothing else.
    """
    results: dict[Check, int] = {}
    row_checks = [c for c in checks if c.name in ROW_CHECKS]
    if row_checks:
        row = df.agg(*[F.count_if(c.violation()).alias(f"c{i}") for i, c in enumerate(row_checks)]).first()
        results.update({c: int(row[i]) for i, c in enumerate(row_checks)})

    for column in sorted({c.column for c in checks if c.name in (UNIQUE, UNIQUE_ORDERS)}):
        # Every repeated value counts for one check, NULL only for the other.
        repeated = duplicate_keys(df, column).agg(F.count(column), F.count(F.lit(1))).first()
        for c in checks:
            if c.column == column and c.name in (UNIQUE, UNIQUE_ORDERS):
                results[c] = int(repeated[0 if c.name == UNIQUE else 1])

    for c in checks:
        if c.name == MISSING_CUSTOMERS:
            results[c] = missing_customers(df, read("dim_customers")).count()
        elif c not in results:
            raise ValueError(c.name)
    return results


def run_suite(
    spark: SparkSession, read: TableReader, suite: Sequence[Check], *, parallelism: int = 4
) -> DataFrame:
    """Evaluate a suite; one report row per check, in declaration order.

    Tables are checked by concurrent, read-only Spark jobs.
    """
    by_table: dict[str, list[Check]] = {}
    for c in suite:
        by_table.setdefault(c.table, []).append(c)
    frames = {}
    for table in by_table:
        try:
            frames[table] = read(table)
        except Exception as exc:
            raise MissingTableError(f"table {table} is missing") from exc
    failures: dict[Check, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [
            pool.submit(_evaluate_table, frames[table], checks, read)
            for table, checks in by_table.items()
        ]
    for f in futures:
        failures.update(f.result())
    rows = [(c.table, c.column, c.name, failures[c], failures[c] == 0) for c in suite]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def raise_on_failures(report: DataFrame) -> DataFrame:
    """Raise when any check of a report failed; otherwise return the report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name}:{r.check_name}" for r in failed)
        raise AssertionError(f"{len(failed)} data-quality checks failed: {names}")
    return report


# --- listings of violations ------------------------------------------------
def not_null_counts(spark: SparkSession, read: TableReader, suites: Sequence[Check]) -> DataFrame:
    """NULL rows per declared not-null check."""
    report = run_suite(spark, read, [c for c in suites if c.name == NOT_NULL])
    return report.select("table_name", "column_name", F.col("failures").alias("null_rows"))


def unique_violations(read: TableReader, suites: Sequence[Check]) -> DataFrame:
    """Every non-NULL value repeated under a declared uniqueness check, with its count."""
    parts = [
        duplicate_values(read(c.table), c.column).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(c.column).cast("string").alias("value"),
            F.col("cnt").cast("long").alias("cnt"),
        )
        for c in suites
        if c.name == UNIQUE
    ]
    return _union(parts)


def range_violations(read: TableReader, suites: Sequence[Check]) -> DataFrame:
    """Every value outside a declared inclusive range, one row per failing row."""
    parts = [
        out_of_range(read(c.table), c.column, c.min_value, c.max_value).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(c.column).cast("double").alias("value"),
        )
        for c in suites
        if c.name == BETWEEN
    ]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
