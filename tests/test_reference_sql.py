"""Each job with reference SQL returns exactly the SQL's rows, on real and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag, duckdb_over, rows_of_duckdb, rows_of_spark
from tidemart.plans import jobs
from tidemart.plans.reference_sql import REFERENCE_SQL

JOB_NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, sf_medium, name):
    df = getattr(jobs, name)(spark, sf_medium)
    expected = rows_of_duckdb(duckdb_over(sf_medium), REFERENCE_SQL[name])
    assert_same_bag(rows_of_spark(df), expected)


@pytest.mark.parametrize(
    "name",
    ["dim_geolocation", "orders_fact", "order_items_fact", "order_payments_fact",
     "orders_reviews_fact", "suite_staging", "check_missing_customers", "category_lookup_misses",
     "category_sales_monthly", "customer_cohorts", "seller_scorecard", "orders_status_history",
     "customer_address_history", "customer_segments"],
)
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    expected = rows_of_duckdb(duckdb_over(odd_dir), REFERENCE_SQL[name])
    assert_same_bag(rows_of_spark(df), expected)
