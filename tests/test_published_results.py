"""Jobs that publish tables or number records, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tests.conftest import rows_of
from tillroll import schemas
from tillroll.plans import customers, nightly, pricing, seeding
from tillroll.sources.tables import scan_table, scan_tables


def test_new_customers_get_unique_repeatable_keys(spark, small_dir):
    t = scan_tables(spark, small_dir, "customer_feed", "dim_customer")
    first, again = (customers.assign_customer_keys(df, t["dim_customer"]).collect()
                    for df in (t["customer_feed"], t["customer_feed"].repartition(7)))
    assert set(first) == set(again)
    known = {r[0] for r in t["dim_customer"].select("customer_id").collect()}
    fed = {r[0] for r in t["customer_feed"].select("customer_id").collect()}
    assert {r["customer_id"] for r in first} == fed - known
    highest = max(r[0] for r in t["dim_customer"].select("customer_key").collect())
    keys = [r["customer_key"] for r in first]
    assert len(set(keys)) == len(keys) == len(fed - known) and min(keys) > highest


def sale(key, day, store, customer, quantity, net):
    return (key, f"O{key}", 1, day, customer, 1, store, None, quantity, None, None, None, None,
            net and Decimal(net), None, dt.datetime(2025, 1, 1))


def test_results_by_tier(spark):
    sales = spark.createDataFrame([
        sale(1, 20250105, 1, 10, 2, "5.00"), sale(1, 20250105, 1, 10, 2, "5.00"), sale(2, 20250120, 1, 11, None, "1.50"),
        sale(3, 20250131, 1, None, 1, None), sale(4, 20250230, 1, 10, 9, "9.00")], schemas.FACT_SALES)
    returns = spark.createDataFrame([(1, 1, 20250110, 1, 10, 1, 1, Decimal("4.00"), None, None, None),
                                     (2, None, 20250201, 1, 99, 2, None, Decimal("3.00"), None, None, None)], schemas.FACT_RETURNS)
    tiers = spark.createDataFrame([(10, "GOLD"), (10, "BRONZE"), (11, "GOLD")], "customer_key bigint, loyalty_tier string")
    assert {tuple(r) for r in nightly.results_by_tier(sales, returns, tiers).collect()} == {
        (202501, 1, "GOLD", 4, Decimal("11.50"), 1, Decimal("4.00")), (202501, 1, None, 1, Decimal("0.00"), 0, Decimal("0.00")),
        (202502, 2, None, 0, Decimal("0.00"), 0, Decimal("3.00"))}


def test_nightly_load_publishes_what_its_tables_hold(spark, small_dir):
    results = nightly.run_nightly_warehouse_load(spark, small_dir)
    assert rows_of(results) == rows_of(nightly.run_nightly_warehouse_load(spark, small_dir))
    held = scan_table(spark, small_dir, "fact_returns").selectExpr("sum(refund_amount)").first()[0]
    assert results.selectExpr("sum(refund_total)").first()[0] > held


def test_sales_around_a_price_change(spark):
    def version(key, sku, day, price):
        return (key, sku, "n", "c", None, None, None, None, price and Decimal(price), True, None, dt.datetime(2025, 3, day, 15), None, False)

    products = spark.createDataFrame([
        version(1, "A", 1, "10.00"), version(2, "A", 10, "12.00"), version(2, "A", 10, "12.00"), version(3, "B", 1, None),
        version(4, "B", 5, "3.00"), version(5, "C", 1, "1.00"), version(6, "C", 2, "2.00")], schemas.DIM_PRODUCT)
    days = {20250209: 1, 20250210: 2, 20250309: 4, 20250310: 8, 20250406: 16, 20250407: 32, 20250299: 64}
    sales = spark.createDataFrame([sale(k, day, 1, None, n, str(n)) for k, (day, n) in enumerate(days.items())] * 2, schemas.FACT_SALES)
    got = {tuple(r) for r in pricing.price_change_effect(products, sales).collect()}
    assert got == {("A", dt.datetime(2025, 3, 10, 15), Decimal("10.00"), Decimal("12.00"), 12, 48, Decimal(12), Decimal(48)),
                   ("C", dt.datetime(2025, 3, 2, 15), Decimal("1.00"), Decimal("2.00"), 0, 0, Decimal(0), Decimal(0))}


def test_daily_results(spark):
    sales = spark.createDataFrame([
        sale(1, 20250105, 1, 10, 2, "5.00"), sale(2, 20250105, 1, 11, None, "1.50"), sale(3, 20250105, 1, 12, 1, None),
        sale(4, 20250105, None, None, 1, "2.00")], schemas.FACT_SALES)
    returns = spark.createDataFrame([(1, 1, 20250105, 1, 10, 1, 1, Decimal("4.00"), None, None, None)], schemas.FACT_RETURNS)
    products = spark.createDataFrame([(1, "P")], "product_key bigint, sku string")
    people = spark.createDataFrame([(10, "c"), (11, "c"), (12, "d")], "customer_key bigint, customer_id string")
    day = dt.date(2025, 1, 5)
    assert {tuple(r) for r in seeding.daily_results(sales, returns, products, people).collect()} == {
        (day, 1, "P", 3, Decimal("6.50"), 2, 1, Decimal("4.00")), (day, None, "P", 1, Decimal("2.00"), 0, 0, Decimal("0.00"))}
