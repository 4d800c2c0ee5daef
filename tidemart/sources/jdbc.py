"""Read source tables from a relational database over JDBC, in parallel ranges.

Each table is split on one column into contiguous ranges, one Spark task
each. The number of ranges follows the number of rows, and their limits are
quantiles of a sample of the column that the database itself draws and sorts,
so ranges stay of similar size however large the table is or however its keys
are spread. Rows that share one value always lie in one range.

The ranges cover the whole domain of the column exactly once: the first also
takes the rows whose column is NULL or below the sample, and the last is
open-ended, so no row is lost or read twice whatever the values are. Limits
keep the order the database gave them, which need not be that of Python.

Column names come back as the database stores them (often upper case);
ingest lower-cases them and casts decimal coordinates to double.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

#: Rows read by one task, about.
ROWS_PER_RANGE = 1_000_000
#: Rows sampled for each range; more make ranges more alike in size.
SAMPLED_PER_RANGE = 200

#: Column each source table is split on.
SPLIT_COLUMNS: Mapping[str, str] = {
    "customers_dataset": "CUSTOMER_ID",
    "geolocation_dataset": "GEOLOCATION_ZIP_CODE_PREFIX",
    "orders_dataset": "ORDER_ID",
    "order_items_dataset": "ORDER_ID",
    "order_payments_dataset": "ORDER_ID",
    "order_reviews_dataset": "REVIEW_ID",
    "products_dataset": "PRODUCT_ID",
    "sellers_dataset": "SELLER_ID",
}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """WHERE clauses splitting ``column`` at ``boundaries`` into disjoint, covering ranges.

    ``boundaries`` ascend in the database's order. With b1 < b2 < ... < bn the
    ranges are: below b1 or NULL, [b1, b2), ..., [bn, +inf). No boundaries
    gives one range: everything.
    """
    bounds = list(dict.fromkeys(boundaries))
    if not bounds:
        return ["1 = 1"]
    preds = [f"({column} < {_quote(bounds[0])} OR {column} IS NULL)"]
    for low, high in zip(bounds, bounds[1:]):
        preds.append(f"({column} >= {_quote(low)} AND {column} < {_quote(high)})")
    preds.append(f"({column} >= {_quote(bounds[-1])})")
    return preds


def range_count(rows: int, rows_per_range: int = ROWS_PER_RANGE) -> int:
    return max(1, -(-rows // rows_per_range))


def boundaries_query(table: str, column: str, rows: int, ranges: int) -> str:
    """SQL for the limits between ``ranges`` ranges of a table of ``rows`` rows.

    The database samples about ``SAMPLED_PER_RANGE`` rows per range, sorts them
    and returns the number and first value of each part but the lowest.
    """
    percent = min(100.0, 100.0 * SAMPLED_PER_RANGE * ranges / max(1, rows))
    return (
        f"SELECT PART, MIN(K) AS LOWEST FROM ("
        f"SELECT {column} AS K, NTILE({ranges}) OVER (ORDER BY {column}) AS PART "
        f"FROM {table} TABLESAMPLE BERNOULLI ({percent:.6f}) WHERE {column} IS NOT NULL) S "
        f"WHERE PART > 1 GROUP BY PART"
    )


@dataclass(frozen=True)
class JdbcSource:
    """Source tables in a database reached over JDBC.

    ``table_names`` maps a source table to its name in the database (default:
    the upper-cased source name), and ``split_columns`` to the text column it
    is split on; a table without one is read by a single task.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=lambda: dict(SPLIT_COLUMNS))
    rows_per_range: int = ROWS_PER_RANGE
    fetch_size: int = 10_000

    def db_table(self, table: str) -> str:
        return self.table_names.get(table, table.upper())

    def _options(self) -> dict[str, str]:
        return {"url": self.url, "fetchsize": str(self.fetch_size), **self.properties}

    def _ask(self, spark: SparkSession, sql: str) -> list[Row]:
        return spark.read.format("jdbc").options(**self._options()).option("query", sql).load().collect()

    def predicates(self, spark: SparkSession, table: str) -> list[str]:
        """The ranges a source table is read in, one task each."""
        name, column = self.db_table(table), self.split_columns.get(table)
        if column is None:
            return range_predicates("", ())
        rows = int(self._ask(spark, f"SELECT COUNT(*) AS N FROM {name}")[0][0])
        ranges = range_count(rows, self.rows_per_range)
        if ranges == 1:
            return range_predicates(column, ())
        limits = {int(part): lowest for part, lowest in self._ask(spark, boundaries_query(name, column, rows, ranges))}
        return range_predicates(column, [limits[part] for part in sorted(limits)])

    def __call__(self, spark: SparkSession, table: str) -> DataFrame:
        properties = {"fetchsize": str(self.fetch_size), **self.properties}
        return spark.read.jdbc(
            self.url, self.db_table(table), predicates=self.predicates(spark, table), properties=properties
        )
