"""Stored loads: sales batches by date partition, returns appends and the allowlist table.

Each job writes its table, and loading the same input again leaves the table
as it was.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

from tests.conftest import rows_of
from tillroll import schemas
from tillroll.operators.matching import split_by_keys
from tillroll.plans import audit, loads, recommend
from tillroll.sources import sinks
from tillroll.sources.tables import scan_table, scan_tables


def test_returns_are_appended_once(spark, small_dir, scratch):
    t = scan_tables(spark, small_dir, "landed_returns", "fact_sales", "fact_returns", "dim_product",
                    "dim_customer", "dim_store")
    path = os.path.join(scratch, "returns")
    t["fact_returns"].write.parquet(path)
    before = t["fact_returns"].count()

    def load(start_after):
        rows, rejected = loads.load_returns_batch(t["landed_returns"], t["fact_sales"], t["dim_product"],
                                                  t["dim_customer"], t["dim_store"], start_after)
        return rows_of(loads.append_returns(spark, rows, rejected, path, ["return_id"]))

    first = load(10**6)
    assert load(2 * 10**6) == first
    assert spark.read.parquet(path).count() == before + sum(first.values())
    keys = [r[1] for r in first]
    assert len(keys) == len(set(keys)) and min(keys) > 10**6
    ids = t["landed_returns"].select("return_id").distinct().count()
    assert len(keys) + spark.read.parquet(f"{path}_quarantine").select("return_id").distinct().count() == ids


def _sale(key, order, line, day, net="1.00"):
    return (key, order, line, day, None, 1, 1, None, 1, None, None, None, None, Decimal(net), None,
            dt.datetime(2025, 1, 1))


def test_upsert_replaces_lines_and_leaves_other_months_alone(spark):
    facts = spark.createDataFrame(
        [_sale(1, "A", 1, 20250105), _sale(1, "A", 1, 20250105), _sale(2, "A", None, 20250106),
         _sale(3, "B", 1, 20250210), _sale(4, "C", 1, 20250310), _sale(4, "C", 1, 20250310)], schemas.FACT_SALES)
    path = loads.store_by_month(spark, facts)
    untouched = sorted(os.listdir(f"{path}/sale_month=202503"))
    deduped = spark.createDataFrame([("A", None, "D"), ("A", 1, "U"), ("D", 1, "I")],
                                    "order_id string, order_line_number bigint, op string")
    loaded = spark.createDataFrame([_sale(1, "A", 1, 20250401, "9.00"), _sale(9, "D", 1, 20250211)],
                                   schemas.FACT_SALES)
    for _ in range(2):
        after = loads.upsert_sales(spark, path, deduped, loaded)
        assert sorted((r.sale_key, r.order_id, r.date_key) for r in after.collect()) == [
            (1, "A", 20250401), (3, "B", 20250210), (4, "C", 20250310), (4, "C", 20250310), (9, "D", 20250211)]
    assert sorted(os.listdir(f"{path}/sale_month=202503")) == untouched
    new = loads.new_order_lines(after, deduped, loaded)
    assert new.count() == 0
    assert [r.sale_key for r in loads.new_order_lines(facts, deduped, loaded).collect()] == [9]


def test_return_slips_are_checked_item_by_item(spark, small_dir):
    """The slips are made up for the test."""
    t = scan_tables(spark, small_dir, "fact_sales", "dim_product", "dim_customer", "dim_store")
    sku = t["dim_product"].where("is_current").first().sku
    item = {"sku": sku, "quantity": 1, "refund_amount": "2.005", "condition": " OPENED "}

    def slip(name, items=None, **more):
        return json.dumps({"slip_id": name, "op": "I", "return_date": "2025-03-01", "items": items} | more)

    bodies = [slip("one", [item, item]), slip("two", [item]), slip("two", [item], op="D"),
              slip("three", [item | {"quantity": 1.5}, item | {"sku": "none"}, item | {"refund_amount": "x"}]),
              slip("four"), "[" + slip("five", [item]) + "]", slip("six", [item]) + " x", slip("seven", [item])[:-3],
              slip(" ", [item]), slip("eight", [item], return_date="2025-02-30"), slip("nine", [item], op="X"),
              slip("ten", "text"), None, ""]
    slips = spark.createDataFrame([(n, "f", dt.datetime(2025, 3, 2), b) for n, b in enumerate(bodies)],
                                  "record_no bigint, source_file string, loaded_at timestamp_ntz, body string")
    rows, rejected = loads.load_return_slips(slips, t["fact_sales"], t["dim_product"], t["dim_customer"],
                                             t["dim_store"])
    assert sorted((r.slip_id, r.item_no, r.quantity, str(r.refund_amount), r.condition, r.date_key)
                  for r in rows.collect()) == [("one", n, 1, "2.01", "OPENED", 20250301) for n in (1, 2)]
    assert sorted((r.record_no, r.item_no or 0, r.reason) for r in rejected.collect()) == [
        (3, 1, "cast:quantity"), (3, 2, "unresolved:product"), (3, 3, "cast:refund_amount"),
        (5, 0, "malformed:body"), (6, 0, "malformed:body"), (7, 0, "malformed:body"), (8, 0, "null:slip_id"),
        (9, 0, "cast:return_date"), (10, 0, "cast:op"), (11, 0, "malformed:items"), (12, 0, "malformed:body"),
        (13, 0, "malformed:body")]


def test_allowlist_table_replaced_per_feed(spark, small_dir, scratch):
    snaps = scan_table(spark, small_dir, "ip_feed_snapshots")
    path, status = os.path.join(scratch, "allowlist"), os.path.join(scratch, "status")
    first = rows_of(audit.store_allowlist(spark, snaps, path, status))
    assert first == rows_of(audit.current_allowlist(snaps))
    assert rows_of(audit.store_allowlist(spark, snaps, path, status)) == first
    assert spark.read.parquet(status).count() == 2 * snaps.count()


def test_replacement_cut_short_is_finished(spark, scratch):
    path, schema = os.path.join(scratch, "t"), schemas._schema("n bigint")
    assert not sinks.table_ready(spark, path, schema)
    sinks.replace_table(spark.range(3).toDF("n"), path)
    sinks.replace_table(sinks.read_table(spark, path, schema).where("n > 0"), path)
    os.rename(path, f"{path}_lost")  # as if the overwrite had stopped after removing the old rows
    assert sinks.table_ready(spark, path, schema)
    assert sorted(r.n for r in sinks.read_table(spark, path, schema).collect()) == [1, 2]


def test_recommended_products_are_new_to_the_customer(spark, small_dir):
    t = scan_tables(spark, small_dir, "fact_sales", "dim_customer")
    bought = recommend.purchases_before(t["fact_sales"], t["dim_customer"], "2025-12-01")
    listed = recommend.recommend_products(t["fact_sales"], t["dim_customer"], "2025-12-01")
    assert listed.join(bought, ["customer_id", "product_key"]).count() == 0
    held, products = Counter(r.customer_id for r in bought.collect()), bought.select("product_key").distinct().count()
    ranks = {c: [] for c in held}
    for r in listed.orderBy("customer_id", "rank").collect():
        ranks[r.customer_id].append((r["rank"], r.score))
    for customer, found in ranks.items():
        assert [n for n, _ in found] == list(range(1, min(10, products - held[customer]) + 1))
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)


def test_batch_drops_other_facts_before_they_are_shuffled(spark, small_dir):
    facts = scan_table(spark, small_dir, "fact_sales")
    lines = spark.createDataFrame([("SO1", 1), ("SO1", None)], "order_id string, order_line_number bigint")
    kept = loads.facts_of_lines(facts, lines).groupBy("order_id").count()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") < plan.index("BroadcastHashJoin") < plan.index("parquet") and "LeftSemi" in plan
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_sales_batch_worked_out_by_hand(spark):
    """Products, people, stores and orders are made up for the test."""
    def at(day):
        return dt.datetime(2025, 3, day, 10)

    facts = spark.createDataFrame([_sale(*r) for r in [(7, "A", 1, 20250301), (9, "A", 1, 20250301), (3, "B", 1, 20250301)]],
                                  schemas.FACT_SALES)
    products = spark.createDataFrame([("P", 1, at(1), at(5)), ("P", 2, at(5), None), ("P", 4, at(5), None), ("Q", 3, at(9), None)],
                                     "sku string, product_key bigint, effective_from timestamp_ntz, effective_to timestamp_ntz")
    customers = spark.createDataFrame([("C", 11, at(1), at(3)), ("C", 12, at(3), None)],
                                      "customer_id string, customer_key bigint, effective_from timestamp_ntz, effective_to timestamp_ntz")
    stores = spark.createDataFrame([("S", 21), ("S", 22)], "store_id string, store_key bigint")
    staff = spark.createDataFrame([("E", 31), ("E", 30)], "employee_id string, employee_key bigint")
    money = [Decimal("5.00")] * 5

    def line(no, op, order, number, day, customer, sku, store, employee):
        return ("f", no, at(20), op, order, number, at(day), customer, sku, store, employee, 2, *money, "CARD")

    deduped = spark.createDataFrame([
        line(1, "U", "A", 1, 4, "C", "P", "S", "E"), line(2, "I", "A", None, 5, None, "P", "S", None),
        line(3, "I", "N", 1, 2, "C", "P", "S", "X"), line(4, "D", "B", 1, 4, "C", "P", "S", "E"),
        line(5, "I", "N", 2, 4, "C", "Q", "S", "E"), line(6, "I", "N", 3, 4, "C", "Q", "T", "E")],
        "source_file string, record_no bigint, loaded_at timestamp_ntz, op string, order_id string, order_line_number bigint, "
        "sold_at timestamp_ntz, customer_id string, sku string, store_id string, employee_id string, quantity bigint, "
        "unit_price decimal(12,2), discount_amount decimal(12,2), tax_amount decimal(12,2), gross_amount decimal(14,2), "
        "net_amount decimal(14,2), payment_method string")
    loaded, rejected = loads.load_sales_batch(deduped, facts, products, customers, stores, staff)
    rows = {(r.order_id, r.order_line_number): r for r in loaded.collect()}
    assert {k: (r.date_key, r.customer_key, r.product_key, r.store_key, r.employee_key) for k, r in rows.items()} == {
        ("A", 1): (20250304, 12, 1, 22, 31), ("A", None): (20250305, None, 4, 22, None), ("N", 1): (20250302, 11, 1, 22, None)}
    assert rows["A", 1].sale_key == 9
    assert {rows["A", None].sale_key, rows["N", 1].sale_key} == {10, 11}
    assert {(r.record_no, r.reason) for r in rejected.collect()} == {(5, "unresolved:sku"), (6, "unresolved:sku,unresolved:store_id")}


def test_returned_line_takes_the_product_of_its_own_sale(spark):
    """A sale key that two order lines share, made up for the test."""
    sales = spark.createDataFrame([_sale(5, "A", 1, 20250301), _sale(5, "B", 1, 20250302)], schemas.FACT_SALES)
    sales = sales.withColumn("product_key", sales["date_key"].cast("bigint"))
    returned = spark.createDataFrame([("r1", "A", 1, "s", None, None), ("r2", "B", 1, "s", None, None), ("r3", "C", 1, "s", None, None)],
                                     "return_id string, order_id string, order_line_number bigint, sku string, customer_id string, store_id string")
    nobody = spark.createDataFrame([], "sku string, product_key bigint, customer_id string, customer_key bigint, "
                                       "store_id string, store_key bigint, is_current boolean")
    rows = loads.resolve_returns(returned, sales, nobody, nobody, nobody).collect()
    assert {r["return_id"]: (r["sale_key"], r["product_key"]) for r in rows} == {
        "r1": (5, 20250301), "r2": (5, 20250302), "r3": (None, None)}


def test_large_batch_shuffles_only_facts_it_may_replace(spark, monkeypatch):
    """Order lines made up for the test; a batch of more than two lines counts as large."""
    monkeypatch.setattr(loads, "BROADCAST_LINES", 2)
    facts = spark.createDataFrame([_sale(n, f"O{n}", None if n % 7 == 0 else 1, 20250101 + 100 * (n % 3))
                                   for n in range(600)] + [_sale(7, "O7", None, 20250201)], schemas.FACT_SALES)
    path = loads.store_by_month(spark, facts)
    stored = spark.read.parquet(path)
    lines = spark.createDataFrame([("O7", None), ("O8", 1), ("O9", None), ("O10", 1), ("new", 1)],
                                  "order_id string, order_line_number bigint").checkpoint()
    assert sorted(r.sale_key for r in loads.facts_of_lines(stored, lines).collect()) == [7, 7, 8, 10]
    compared, others = split_by_keys(stored, lines, loads.LINE)
    assert compared.count() + others.count() == 601 and compared.count() < 100
    assert "hashpartitioning(order_id" not in others._jdf.queryExecution().executedPlan().toString()
    added = spark.createDataFrame([_sale(8, "O8", 1, 20250401)], schemas.FACT_SALES)
    for _ in range(2):
        after = loads.replace_order_lines(spark, path, lines.toDF("_oid", "_oln"), added)
        assert sorted((r.sale_key, r.date_key) for r in after.collect() if r.sale_key in (7, 8, 9, 10)) == [
            (8, 20250401), (9, 20250101)]
        assert after.count() == 601 - 4 + 1
