"""Late customer changes and landed products, on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tillroll import schemas
from tillroll.plans import customers, restatements


def _at(day):
    return dt.datetime.fromisoformat(day) if day else None


def _versions(spark, rows):
    return spark.createDataFrame([(k, c, _at(a), _at(b)) for k, c, a, b in rows],
                                 "customer_key bigint, customer_id string, effective_from timestamp_ntz, "
                                 "effective_to timestamp_ntz")


def test_sales_follow_the_version_of_their_day(spark):
    before = _versions(spark, [(1, "A", "2025-01-01", None), (2, "B", "2025-01-10", None),
                               (3, "C", "2025-01-01", None), (3, "D", "2025-01-01", None)])
    after = _versions(spark, [(1, "A", "2025-01-01", "2025-02-01T12:00:00"), (7, "A", "2025-02-01T12:00:00", None),
                              (2, "B", "2025-01-10", None), (3, "C", "2025-01-01", None), (3, "D", "2025-01-01", None)])
    sales = [(1, 20250115), (1, 20250201), (1, 20250202), (2, 20250101), (3, 20250105), (None, 20250105),
             (9, 20250105), (1, 20250230)]
    facts = spark.createDataFrame([(n, *s) for n, s in enumerate(sales)], "n int, customer_key bigint, date_key int")
    out = restatements.restate_customer_keys(facts, before, after)
    assert [(r.customer_key, r.customer_id, r.version_from and r.version_from.isoformat()[:10])
            for r in out.orderBy("n").collect()] == [
        (1, "A", "2025-01-01"), (1, "A", "2025-01-01"), (7, "A", "2025-02-01"), (2, "B", "2025-01-10"),
        (3, None, None), (None, None, None), (9, None, None), (1, None, None)]
    again = restatements.restate_customer_keys(out.select(*facts.columns), after, after)
    assert again.select("n", "customer_key").exceptAll(out.select("n", "customer_key")).count() == 0


def test_products_become_versions_and_keep_their_keys(spark):
    landed = [(1, "2025-01-01", " S1 ", "Lamp", "1.005", "TRUE"), (2, "2025-01-01", "S1", "Lamp", "2", "true"),
              (3, "2025-02-01", "S1", "Lamp", "2.00", "True"), (4, "2025-03-01", "S1", "Lamp", "3", "false"),
              (5, "2025-01-01", "S2", None, None, None), (6, "2025-01-01", "  ", "Lamp", "1", "true"),
              (7, "2025-01-01", "S3", "Lamp", "1,5", "true"), (8, "2025-01-01", "S4", "Lamp", "1", "yes")]
    rows = [(n, "f", _at(day), _at(day), sku, name, None, None, None, None, cost, None, active, None)
            for n, day, sku, name, cost, active in landed]
    table = spark.createDataFrame(rows, "record_no bigint, source_file string, loaded_at timestamp_ntz, "
                                  "changed_at timestamp_ntz, sku string, product_name string, category string, "
                                  "subcategory string, brand string, model_number string, unit_cost string, "
                                  "list_price string, is_active string, launch_date string")
    held = spark.createDataFrame([(50, "S1", *[None] * 9, _at("2025-03-01"), None, True)], schemas.DIM_PRODUCT)
    built, rejected = customers.build_dim_product(table, held)
    got = {(r.sku, r.effective_from.month): r for r in built.collect()}
    assert set(got) == {("S1", 1), ("S1", 3), ("S2", 1)}
    assert str(got["S1", 1].unit_cost) == "2.00" and got["S1", 1].effective_to == _at("2025-03-01")
    assert got["S1", 3].product_key == 50 and got["S1", 3].is_current and got["S1", 3].is_active is False
    assert {got["S1", 1].product_key, got["S2", 1].product_key} == {51, 52}
    assert sorted((r.record_no, r.reasons) for r in rejected.collect()) == [
        (6, ["null:sku"]), (7, ["cast:unit_cost"]), (8, ["cast:is_active"])]


def test_only_sales_that_may_move_are_joined(spark):
    """Every tenth customer, made up for the test, gets a second version from February on."""
    first = [(n, f"C{n}", "2025-01-01", None) for n in range(200)]
    before = _versions(spark, first)
    after = _versions(spark, [(n, c, a, "2025-02-01" if n % 10 == 0 else None) for n, c, a, _ in first]
                      + [(1000 + n, c, "2025-02-01", None) for n, c, *_ in first if n % 10 == 0])
    facts = spark.createDataFrame([(n % 200, day, n) for n in range(400) for day in (20250115, 20250215)]
                                  + [(None, 20250215, 1), (7000, 20250215, 2), (10, 20250230, 3)],
                                  "customer_key bigint, date_key int, n int")
    moved = restatements.move_customer_keys(facts, before, after)
    want = restatements.restate_customer_keys(facts, before, after).select(*facts.columns)
    assert sorted(map(str, moved.collect())) == sorted(map(str, want.collect()))
    assert moved.where("customer_key >= 1000 AND customer_key < 7000").count() == 40
