"""Stock positions from streams, on small rows worked out by hand and in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillroll import schemas
from tillroll.functions.calendar import calendar_day
from tillroll.sources import sinks
from tillroll.streaming import positions

SCHEMAS = {"counts": schemas.FACT_INVENTORY, "sales": schemas.FACT_SALES, "returns": schemas.FACT_RETURNS}


def at(hour):
    return dt.datetime(2025, 3, 1, hour)


def land(spark, scratch, folder, *rows):
    """One more file of rows, given as dictionaries, in an arrival folder."""
    schema = SCHEMAS[folder]
    data = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}")


def count(day, qty, hour=0, product=1, store=1):
    return {"snapshot_date_key": day, "product_key": product, "store_key": store, "on_hand_qty": qty, "load_timestamp": at(hour)}


def line(name, key, day, qty, hour=0, product=1, store=1):
    return {name: key, "date_key": day, "product_key": product, "store_key": store, "quantity": qty, "load_timestamp": at(hour)}


def run(spark, scratch):
    got = positions.stream_stock_positions(spark, *(f"{scratch}/{f}" for f in SCHEMAS), f"{scratch}/checkpoint",
                                           f"{scratch}/positions")
    return {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()}


def test_late_and_corrected_rows_across_restarts(spark, scratch):
    day = dt.date(2025, 3, 10)
    land(spark, scratch, "counts", count(20250310, 50), count(20250399, 7), count(20250312, None), count(20250301, 9, 5))
    land(spark, scratch, "sales", line("sale_key", 1, 20250311, 4), line("sale_key", 2, 20250310, 8),
         line("sale_key", 3, 20250311, None), line("sale_key", 4, 20250311, 1, store=None))
    land(spark, scratch, "returns", line("return_key", 1, 20250312, 1), line("return_key", 2, 20250312, 2, product=2))
    assert run(spark, scratch) == {(1, 1): (day, 50, 4, 1, 47)}
    assert run(spark, scratch) == {(1, 1): (day, 50, 4, 1, 47)}

    # Sale 1 moves to another product, an older version of sale 2 comes late, product 2 gets its first count.
    land(spark, scratch, "sales", line("sale_key", 1, 20250311, 3, 2, product=2),
         {**line("sale_key", 2, 20250315, 8), "load_timestamp": at(0) - dt.timedelta(days=1)})
    land(spark, scratch, "counts", count(20250305, 0, product=2))
    assert run(spark, scratch) == {(1, 1): (day, 50, 0, 1, 51), (2, 1): (dt.date(2025, 3, 5), 0, 3, 2, -1)}

    # A later count leaves earlier movements behind; the same day's count is corrected for product 2.
    land(spark, scratch, "counts", count(20250311, 40), count(20250305, 6, 1, product=2))
    land(spark, scratch, "sales", line("sale_key", 5, 20250401, 2), line("sale_key", 6, 20250311, 9))
    assert run(spark, scratch) == {(1, 1): (dt.date(2025, 3, 11), 40, 2, 1, 39), (2, 1): (dt.date(2025, 3, 5), 6, 3, 2, 5)}


def test_a_batch_that_stopped_before_its_positions_were_stored_counts_once(spark, scratch, monkeypatch):
    land(spark, scratch, "counts", count(20250310, 50))
    land(spark, scratch, "sales", line("sale_key", 1, 20250311, 4))
    land(spark, scratch, "returns", line("return_key", 1, 20250312, 1))
    whole = sinks.replace_table

    def stop_before(df, path):
        raise RuntimeError("stopped")

    def stop_after(df, path):
        whole(df, path)
        raise RuntimeError("stopped")

    for stop in (stop_before, stop_after):
        monkeypatch.setattr(sinks, "replace_table", stop)
        with pytest.raises(Exception, match="stopped"):
            run(spark, scratch)
    monkeypatch.setattr(sinks, "replace_table", whole)
    assert run(spark, scratch) == {(1, 1): (dt.date(2025, 3, 10), 50, 4, 1, 47)}


def test_any_order_of_arrival_gives_the_brute_force_result(spark, scratch):
    pick = random.Random(5)

    def place():
        return {"product": pick.randint(1, 3), "store": pick.randint(1, 2)}

    def some_day():
        return pick.choice([20250131, 20250201, 20250210, 20250228, 20250301, 20250315, 20250230])

    rows = {"counts": [count(some_day(), pick.choice([None, 5, 20]), pick.randint(0, 3), **place()) for _ in range(40)],
            "sales": [line("sale_key", pick.randint(1, 40), some_day(), pick.choice([None, 1, 2, 7]), pick.randint(0, 3), **place())
                      for _ in range(90)],
            "returns": [line("return_key", pick.randint(1, 9), some_day(), pick.randint(1, 3), pick.randint(0, 3), **place())
                        for _ in range(20)]}
    for part in range(3):
        for folder, found in rows.items():
            land(spark, scratch, folder, *found[part::3])
        got = run(spark, scratch)

    real = {r[0]: r[1] for r in spark.createDataFrame([(k,) for k in (20250131, 20250201, 20250210, 20250228, 20250301,
                                                                      20250315, 20250230)], "k int")
            .select("k", calendar_day("k")).collect() if r[1]}
    last, valid = {}, {}
    for r in rows["counts"]:
        if r["snapshot_date_key"] in real and r["on_hand_qty"] is not None:
            k = r["product_key"], r["store_key"]
            last[k] = max(last.get(k, (dt.date.min,)), (real[r["snapshot_date_key"]], r["load_timestamp"], r["on_hand_qty"]))
    for name, kind in (("sale_key", "sales"), ("return_key", "returns")):
        for r in rows[kind]:
            if r["date_key"] in real:
                image = (r["load_timestamp"], r["date_key"], r["product_key"], r["store_key"],
                         -1 if r["quantity"] is None else r["quantity"])
                valid[kind, r[name]] = max(valid.get((kind, r[name]), image), image)
    want = {}
    for k, (day, _, qty) in last.items():
        sold, returned = (sum(max(v[4], 0) for (of, _), v in valid.items() if of == kind and v[2:4] == k and real[v[1]] > day)
                          for kind in ("sales", "returns"))
        want[k] = (day, qty, sold, returned, qty - sold + returned)
    assert got == want


def test_a_batch_and_the_lines_it_corrects_are_shuffled_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(positions, "SMALL_PLACES", 0)
    land(spark, scratch, "counts", count(20250310, 50), count(20250310, 20, product=2))
    land(spark, scratch, "sales", line("sale_key", 1, 20250311, 4), line("sale_key", 2, 20250312, 1))
    land(spark, scratch, "returns", line("return_key", 1, 20250312, 1))
    day = dt.date(2025, 3, 10)
    assert run(spark, scratch) == {(1, 1): (day, 50, 5, 1, 46), (2, 1): (day, 20, 0, 0, 20)}

    batch = spark.createDataFrame(
        [("sale", 1, at(2), 20250313, 2, 1, 3), ("sale", 2, at(0), 20250312, 1, 1, 1), ("sale", 3, at(2), 20250313, 1, 1, 6)],
        "kind string, key bigint, load_timestamp timestamp_ntz, date_key int, product_key bigint, store_key bigint, quantity bigint")
    changed = positions._corrected_lines(spark, batch, f"{scratch}/positions_lines", 1)
    assert changed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.key, r.product_key, r.quantity, r.was_product_key, r.was_quantity) for r in changed.collect()) == [
        (1, 2, 3, 1, 4), (3, 1, 6, None, None)]
