"""Small hand-made inputs for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemart.functions.fingerprint import fingerprint64
from tidemart.operators.dedup import keep_first
from tidemart.operators.joins import not_in, with_new_keys
from tidemart.plans import models as M
from tidemart.plans.build import MartBuilder, read_model
from tidemart.plans.quality import duplicate_keys, duplicate_values, out_of_range
from tidemart.schemas import STAGING_BY_SOURCE
from tidemart.sources.ingest import IngestError, create_staging, decimals_to_double, ingest_table
from tidemart.sources.jdbc import boundaries_query, range_count, range_predicates
from tidemart.sources.warehouse import Warehouse

UTC = timezone.utc


def ts(*args):
    return datetime(*args, tzinfo=UTC)


def stage(spark, wh, source, rows):
    """Replace one staging table's content with ``rows``."""
    table = STAGING_BY_SOURCE[source]
    create_staging(wh, [table])
    df = spark.createDataFrame(rows, table.schema)
    df.write.insertInto(wh.staging_name(table.name), overwrite=True)


def build(wh, run_ts, *names):
    return MartBuilder(wh, run_ts).run(tuple(M.MODELS_BY_NAME[n] for n in names)).collect()


# --- NOT IN ---------------------------------------------------------------------
@pytest.mark.parametrize(
    "right,expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_three_valued(spark, right, expected):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    other = spark.createDataFrame([(v,) for v in right], "k long")
    got = sorted((r.k for r in not_in(left, other, "k").collect()), key=lambda v: (v is None, v))
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=8),
    right=st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=6),
)
def test_not_in_equals_sql(spark, left, right):
    l_df = spark.createDataFrame([(v,) for v in left], "k long")
    r_df = spark.createDataFrame([(v,) for v in right], "k long")
    got = sorted((r.k for r in not_in(l_df, r_df, "k").collect()), key=lambda v: (v is None, v))
    con = duckdb.connect()
    con.execute("CREATE TABLE l (k BIGINT)")
    con.execute("CREATE TABLE r (k BIGINT)")
    if left:
        con.executemany("INSERT INTO l VALUES (?)", [(v,) for v in left])
    if right:
        con.executemany("INSERT INTO r VALUES (?)", [(v,) for v in right])
    want = [r[0] for r in con.execute("SELECT k FROM l WHERE k NOT IN (SELECT k FROM r)").fetchall()]
    assert got == sorted(want, key=lambda v: (v is None, v))


@settings(max_examples=10, deadline=None)
@given(st.permutations([(1, 5.0, "a"), (1, 5.0, "b"), (1, None, "c"), (2, 3.0, "d"), (2, 3.0, "d")]))
def test_keep_first_ignores_input_order(spark, rows):
    df = spark.createDataFrame(list(rows), "k long, v double, t string").repartition(3)
    got = sorted(tuple(r) for r in keep_first(df, ["k"], [F.desc_nulls_last("v")]).collect())
    assert got == [(1, 5.0, "a"), (2, 3.0, "d")]


def test_keep_first_plans_a_partial_group_limit(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = keep_first(df, ["k"], [F.asc("v")])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


# --- models -------------------------------------------------------------------------
def test_geolocation_null_latitude_wins_then_defaults(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "geolocation_dataset", [
        (1, -5.0, -40.0, "a", "S1"), (1, -9.0, -41.0, "b", "S1"),
        (2, -5.0, -42.0, "c", None), (2, None, -43.0, None, "S2"),
    ])
    build(wh, ts(2027, 1, 1), "dim_geolocation")
    got = {r[0]: tuple(r) for r in read_model(wh, M.DIM_GEOLOCATION).collect()}
    assert got[1] == (1, -9.0, -41.0, "b", "S1")
    assert got[2] == (2, 0.0, -43.0, "Unknown", "S2")


def test_review_latest_filing_and_utc_date(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "order_reviews_dataset", [
        ("r1", "o1", 1, ts(2025, 1, 10, 8), None),
        ("r1", "o1", 5, ts(2025, 1, 10, 20), None),
        ("r2", "o2", 3, None, None),
    ])
    build(wh, ts(2027, 1, 1), "orders_reviews_fact")
    got = {r.review_id: r for r in read_model(wh, M.ORDERS_REVIEWS_FACT).collect()}
    assert got["r1"].review_score == 5 and got["r1"].review_creation_date == date(2025, 1, 10)
    assert got["r2"].review_creation_date is None


def test_largest_payment_ties_keep_first_sequence(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "order_payments_dataset", [
        ("o1", 2, "voucher", 1, 50.0), ("o1", 1, "credit_card", 3, 50.0), ("o2", 1, "boleto", 1, None),
    ])
    build(wh, ts(2027, 1, 1), "order_payments_fact")
    got = {r.order_id: r for r in read_model(wh, M.ORDER_PAYMENTS_FACT).collect()}
    assert got["o1"].payment_sequential == 1
    assert got["o2"].payment_value is None


def test_category_translation_rules(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "product_category_name_translation_dataset", [
        (" Toys", "Zed"), ("toys", "abc"), ("pc_gamer", "gaming pc"), (" casa\t", None),
    ])
    stage(spark, wh, "products_dataset", [
        ("p1", "\tTOYS ", 1, 2, 3, 4.0, 5.0, 6.0, 7.0),
        ("p2", "nowhere", None, None, None, None, None, None, None),
        ("p3", None, 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
        ("p4", "pc_gamer", 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
    ])
    build(wh, ts(2027, 1, 1), "dim_product_category_translation", "dim_products")
    cats = read_model(wh, M.DIM_PRODUCT_CATEGORY_TRANSLATION).collect()
    by_name = {}
    for r in cats:
        by_name.setdefault(r.product_category_name, []).append(r)
    assert by_name["toys"][0].product_category_name_translated == "zed"
    assert by_name["casa"][0].product_category_name_translated == "Unknown"
    assert sorted(r.product_category_name_translated for r in by_name["pc_gamer"]) == [
        "PC Gamer", "gaming pc"]
    assert all(r.product_category_id == fingerprint64(r.product_category_name) for r in cats)
    assert {r.processed_at for r in cats} == {datetime(2027, 1, 1)}
    prods = read_model(wh, M.DIM_PRODUCTS).collect()
    p1 = [r for r in prods if r.product_id == "p1"]
    assert len(p1) == 1 and p1[0].product_category_id == fingerprint64("toys")
    assert p1[0].product_category_name == "\tTOYS "
    p2 = [r for r in prods if r.product_id == "p2"][0]
    assert (p2.product_category_id, p2.product_category_name, p2.product_weight_g) == (-1, "nowhere", 0.0)
    p3 = [r for r in prods if r.product_id == "p3"][0]
    assert (p3.product_category_id, p3.product_category_name) == (-1, "Unknown")
    assert len([r for r in prods if r.product_id == "p4"]) == 2


def test_empty_translations_give_the_two_extra_categories(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "product_category_name_translation_dataset", [])
    build(wh, ts(2027, 1, 1), "dim_product_category_translation")
    names = sorted(r.product_category_name for r in read_model(
        wh, M.DIM_PRODUCT_CATEGORY_TRANSLATION).collect())
    assert names == ["pc_gamer", "portateis_cozinha_e_preparadores_de_alimentos"]


def test_fingerprint_known_values(spark):
    # Published values of the 64-bit FarmHash fingerprint.
    assert fingerprint64("") == -7286425919675154353
    assert fingerprint64("1footrue") == -1541654101129638711
    assert fingerprint64("2applefalse") == 2794438866806483259
    assert fingerprint64("3true") == -4880158226897771312
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    for text in ["pc_gamer", "portateis_cozinha_e_preparadores_de_alimentos", "x" * 200, "ação"]:
        assert fingerprint64(text) == guava.hashBytes(bytearray(text.encode())).asLong()


# --- incremental rules --------------------------------------------------------------
def _order(oid, cid, status, purchase):
    return (oid, cid, status, purchase, None, None, None, None)


def test_high_water_mark_is_strict_and_upsert_moves_partition(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [("c1", "u1", 1000, "x", "S")])
    stage(spark, wh, "orders_dataset", [_order("o1", "c1", "shipped", ts(2025, 1, 10, 12))])
    build(wh, ts(2027, 1, 1), "dim_customers", "orders_fact")
    stage(spark, wh, "orders_dataset", [
        _order("o1", "c1", "delivered", ts(2025, 1, 11, 9)),
        _order("o2", "c1", "created", ts(2025, 1, 10, 11, 59)),
        _order("o3", "c1", "created", ts(2025, 1, 10, 12)),
        _order("o4", "c9", "created", ts(2025, 1, 10, 12, 1)),
        _order("o5", "c1", "created", None),
    ])
    build(wh, ts(2027, 1, 2), "dim_customers", "orders_fact")
    got = {r.order_id: r for r in read_model(wh, M.ORDERS_FACT).collect()}
    assert set(got) == {"o1", "o4"}
    assert got["o1"].order_status == "delivered"
    assert got["o4"].customer_unique_id == "Unknown"
    days = {r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.mart_name('orders_fact')}").collect()}
    assert "order_purchase_day=2025-01-10" in days and "order_purchase_day=2025-01-11" in days
    jan10 = wh.mart("orders_fact").where(F.col("order_purchase_day") == date(2025, 1, 10))
    assert [r.order_id for r in jan10.collect()] == ["o4"]


def test_several_new_rows_for_one_stored_key_fail(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [("c1", "u1", 1000, "x", "S")])
    stage(spark, wh, "orders_dataset", [_order("k1", "c1", "a", ts(2025, 1, 1))])
    build(wh, ts(2027, 1, 1), "dim_customers", "orders_fact")
    stage(spark, wh, "orders_dataset", [_order("k1", "c1", "b", ts(2025, 1, 2)),
                                        _order("k1", "c1", "c", ts(2025, 1, 3))])
    with pytest.raises(ValueError, match="several new rows"):
        build(wh, ts(2027, 1, 2), "dim_customers", "orders_fact")


def test_empty_stored_fact_loads_nothing(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [])
    stage(spark, wh, "orders_dataset", [])
    build(wh, ts(2027, 1, 1), "dim_customers", "orders_fact")
    stage(spark, wh, "orders_dataset", [_order("o1", "c1", "a", ts(2025, 1, 1))])
    build(wh, ts(2027, 1, 2), "dim_customers", "orders_fact")
    assert read_model(wh, M.ORDERS_FACT).count() == 0


def test_items_merge_on_order_and_item_number(spark):
    wh = Warehouse.fresh(spark).create()

    def item(o, i, day):
        return (o, i, "p", "s", ts(2025, 1, day), 1.0, 1.0)

    stage(spark, wh, "order_items_dataset", [item("o1", 1, 10), item("o2", 1, 10)])
    build(wh, ts(2027, 1, 1), "order_items_fact")
    stage(spark, wh, "order_items_dataset", [item("o1", 1, 10), item("o2", 1, 10), item("o3", 1, 11),
                                             item("o1", 1, 10)])
    build(wh, ts(2027, 1, 2), "order_items_fact")
    got = sorted((r.order_id, r.shipping_limit_date) for r in read_model(wh, M.ORDER_ITEMS_FACT).collect())
    assert got == [("o1", date(2025, 1, 10)), ("o2", date(2025, 1, 10)), ("o3", date(2025, 1, 11))]


def test_insert_only_dimension_never_updates(spark):
    wh = Warehouse.fresh(spark).create()
    stage(spark, wh, "customers_dataset", [("c1", "u1", None, "alpha", "S"), ("c2", "u2", 1, "beta", "S")])
    build(wh, ts(2027, 1, 1), "dim_customers")
    stage(spark, wh, "customers_dataset", [("c1", "u1", 1, "gamma", "S"), ("c3", None, None, None, "S")])
    build(wh, ts(2027, 1, 2), "dim_customers")
    got = sorted(tuple(r) for r in read_model(wh, M.DIM_CUSTOMERS).collect())
    assert got == [("c1", "u1", 0, "alpha", "S"), ("c2", "u2", 1, "beta", "S"),
                   ("c3", None, 0, "Unknown", "S")]


# --- ingest -----------------------------------------------------------------------
def test_zip_text_becomes_integer_and_bad_text_fails(spark, tmp_path):
    rows = [("c1", "u", "01037", "x", "S"), ("c2", "u", None, "x", "S"), ("c3", "u", " 04110\t", "x", "S")]
    src = tmp_path / "src"
    spark.createDataFrame(rows, "customer_id string, customer_unique_id string, "
                          "customer_zip_code_prefix string, customer_city string, customer_state string"
                          ).write.parquet(str(src / "customers_dataset.parquet"))
    from tidemart.sources.ingest import FileSource
    wh = Warehouse.fresh(spark).create()
    ingest_table(wh, FileSource(str(src)), "customers_dataset")
    got = sorted((r.customer_id, r.customer_zip_code_prefix) for r in wh.staging("stg_customers_dataset").collect())
    assert got == [("c1", 1037), ("c2", None), ("c3", 4110)]
    bad = tmp_path / "bad"
    spark.createDataFrame([("c9", "u", "12a45", "x", "S")], "customer_id string, customer_unique_id string, "
                          "customer_zip_code_prefix string, customer_city string, customer_state string"
                          ).write.parquet(str(bad / "customers_dataset.parquet"))
    with pytest.raises(IngestError):
        ingest_table(wh, FileSource(str(bad)), "customers_dataset")
    # The failed copy left the previous content in place.
    assert wh.staging("stg_customers_dataset").count() == 3


def test_null_required_value_fails_and_keeps_previous_copy(spark, tmp_path):
    from tidemart.sources.ingest import FileSource
    src = tmp_path / "src"
    schema = "product_category_name string, product_category_name_english string"
    spark.createDataFrame([("a", "A")], schema).write.parquet(
        str(src / "product_category_name_translation_dataset.parquet"))
    wh = Warehouse.fresh(spark).create()
    ingest_table(wh, FileSource(str(src)), "product_category_name_translation_dataset")
    bad = tmp_path / "bad"
    spark.createDataFrame([(None, "B")], schema).write.parquet(
        str(bad / "product_category_name_translation_dataset.parquet"))
    with pytest.raises(IngestError):
        ingest_table(wh, FileSource(str(bad)), "product_category_name_translation_dataset")
    assert [tuple(r) for r in wh.staging("stg_product_category_name_translation_dataset").collect()] == [("a", "A")]


def test_decimals_cast_only_when_both_coordinates_exist(spark):
    both = spark.sql("SELECT CAST(1.5 AS DECIMAL(18,8)) AS geolocation_lat, "
                     "CAST(-2.25 AS DECIMAL(18,8)) AS geolocation_lng")
    out = decimals_to_double(both, ("geolocation_lat", "geolocation_lng"))
    assert dict(out.dtypes) == {"geolocation_lat": "double", "geolocation_lng": "double"}
    one = spark.sql("SELECT CAST(1.5 AS DECIMAL(18,8)) AS geolocation_lat")
    assert dict(decimals_to_double(one, ("geolocation_lat", "geolocation_lng")).dtypes) == {
        "geolocation_lat": "decimal(18,8)"}


# --- checks -----------------------------------------------------------------------------
def test_unique_and_duplicate_order_checks_treat_null_differently(spark):
    df = spark.createDataFrame([("o1",), ("o1",), (None,), (None,), ("o2",)], "order_id string")
    assert sorted(tuple(r) for r in duplicate_values(df, "order_id").collect()) == [("o1", 2)]
    got = sorted((tuple(r) for r in duplicate_keys(df, "order_id").collect()), key=str)
    assert got == sorted([("o1", 2), (None, 2)], key=str)


def test_range_check_lets_null_pass(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "review_score long")
    got = sorted(r[0] for r in out_of_range(df, "review_score", 1, 5).collect())
    assert got == [0, 6]


# --- JDBC ranges ------------------------------------------------------------------------
@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789abcdefXYZ '", max_size=6)), max_size=30))
def test_jdbc_ranges_cover_every_value_exactly_once(values):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR)")
    if values:
        con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    total = 0
    for pred in range_predicates("k", "123456789abcdef"):
        total += con.execute(f"SELECT count(*) FROM t WHERE {pred}").fetchone()[0]
    assert total == len(values)


def ranges_of(con: duckdb.DuckDBPyConnection, rows: int, rows_per_range: int) -> list[int]:
    """Rows in each range that a table ``t`` is read in."""
    query = boundaries_query("t", "k", rows, range_count(rows, rows_per_range))
    # DuckDB takes the share of rows to sample with its unit only.
    found = con.execute(query.replace(") WHERE", " PERCENT) WHERE")).fetchall()
    limits = [lowest for _, lowest in sorted(found)]
    return [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in range_predicates("k", limits)]


@pytest.mark.parametrize("key", ["md5(i::VARCHAR)", "'order-' || lpad(i::VARCHAR, 9, '0')"])
def test_ten_times_the_rows_are_read_in_ten_times_the_ranges(key):
    for rows in (40_000, 400_000):
        con = duckdb.connect()
        con.execute(f"CREATE TABLE t AS SELECT {key} AS k FROM range({rows}) r(i)")
        sizes = ranges_of(con, rows, 10_000)
        assert len(sizes) == rows // 10_000 and sum(sizes) == rows
        assert max(sizes) < 2 * 10_000


def test_a_key_with_a_third_of_all_rows_stays_in_one_range():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT CASE WHEN i % 3 = 0 THEN 'hot' WHEN i % 100 > 0 THEN md5(i::VARCHAR) END AS k FROM range(90000) r(i)")
    sizes = ranges_of(con, 90_000, 10_000)
    assert sum(sizes) == 90_000 and sorted(sizes)[-2] < 20_000


def test_new_keys_are_found_as_by_not_in(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("c", 5)]
    left = spark.createDataFrame(rows, "k string, v int")
    for stored in ([], ["a"], ["a", None], ["x", "c"]):
        right = spark.createDataFrame([(k,) for k in stored], "k string")
        expected = sorted(map(str, not_in(left, right, "k").collect()))
        for limit in (0, 100):
            assert sorted(map(str, with_new_keys(left, right, "k", broadcast_limit=limit).collect())) == expected


def test_skew_safe_lookup_equals_a_plain_left_join(spark):
    from tidemart.operators.joins import hot_keys, skew_safe_lookup

    # Made-up orders: one customer holds most of them; one order has no customer id.
    orders = spark.createDataFrame(
        [(f"o{i}", "hot" if i % 4 else f"c{i % 7}") for i in range(200)] + [("o-null", None)],
        "order_id string, customer_id string",
    )
    customers = spark.createDataFrame(
        [("hot", "u1"), ("hot", "u2"), ("c0", "u3"), ("c3", None), (None, "u4")],
        "cid string, unique_id string",
    )
    assert hot_keys(orders, "customer_id", 0.1) == ["hot"]
    got = sorted(map(tuple, skew_safe_lookup(orders, customers, "customer_id", "cid").collect()), key=str)
    want = sorted(map(tuple, orders.join(customers, F.col("customer_id") == F.col("cid"), "left").collect()), key=str)
    assert got == want


def test_build_log_compaction_keeps_every_entry(spark):
    from tidemart.plans.build import BuildLog

    wh = Warehouse.fresh(spark).create()
    log = BuildLog(wh)
    for i in range(6):
        log.record("dim_customers", f"build-{i}", "committed", i, 10 * i)
    before = sorted(tuple(r)[:5] for r in spark.table(log.name).collect())
    log.compact(max_files=3)
    assert len(spark.table(log.name).inputFiles()) == 1
    assert sorted(tuple(r)[:5] for r in spark.table(log.name).collect()) == before
    assert log.last_total("dim_customers") == 50


def test_ingest_copies_the_other_tables_when_one_fails(spark, sf_small, tmp_path):
    from tidemart.sources.ingest import FileSource, ingest_all

    src = tmp_path / "src"
    for t in ("customers_dataset", "sellers_dataset"):
        spark.read.parquet(f"{sf_small}/{t}.parquet").write.parquet(str(src / f"{t}.parquet"))
    wh = Warehouse.fresh(spark).create()
    with pytest.raises(IngestError, match="1 of 3 tables failed"):
        ingest_all(wh, FileSource(str(src)), ["customers_dataset", "sellers_dataset", "orders_dataset"])
    assert wh.staging("stg_customers_dataset").count() == spark.read.parquet(
        f"{sf_small}/customers_dataset.parquet").count()
    assert wh.staging("stg_sellers_dataset").count() > 0
