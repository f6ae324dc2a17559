"""Conform landed text records to typed warehouse rows, with reasons for rejects.

Every rule is a column expression, so a landed batch is checked in one
projection: no UDF, no second pass. A rejected row keeps its typed columns
(NULL where a value did not convert) and lists its reasons as
``<rule>:<column>`` in column order, so accepted plus rejected rows are the
input, row for row.

Rules:

* ``null`` - a required column is NULL after trimming;
* ``length`` - text longer than its declared length;
* ``cast`` - a value that is not of its type (op not I/U/D, integers that are
  not a sign and digits fitting ``bigint``, times that are no real
  ``yyyy-MM-dd HH:mm:ss``, days that are no real ``yyyy-MM-dd``, day keys that are no real
  ``yyyyMMdd``, flags other than true or false, money that is not a sign, digits and an
  optional fraction);
* ``precision`` - money that, rounded half up to cents, has more integer
  digits than its type allows, or a quantity of more than its declared digits
  (which stays).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def clean_text(c: Column) -> Column:
    """Trim leading and trailing white space; an empty result is NULL.

    Rules repeat the trimmed value many times in one projection, so it must cost little: no
    regular expression.
    """
    trimmed = F.trim(c, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", trimmed)


def to_money(c: Column, precision: int, scale: int = 2) -> tuple[Column, Column]:
    """(well formed, value rounded half up to ``scale``, NULL when too large).

    Half-up rounding depends only on the first dropped digit, so the fraction
    is cut to ``scale + 1`` digits before the exact decimal cast.
    """
    formed = c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    cut = F.regexp_extract(c, r"^([+-]?[0-9]+(\.[0-9]{0," + str(scale + 1) + r"})?)", 1)
    exact = cut.try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(exact, scale)
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    fits = rounded.isNotNull() & (F.abs(rounded) < limit)
    value = F.when(formed & fits, rounded.cast(f"decimal({precision},{scale})"))
    return formed, value


def to_timestamp_ntz(c: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A real time in ``pattern`` as ``timestamp_ntz``; NULL otherwise."""
    return F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")


@dataclass
class LandedSpec:
    """How to conform one landed table: column kinds, required columns and lengths."""

    text: Sequence[str]
    required: Sequence[str]
    lengths: dict[str, int]
    integers: Sequence[str] = ()
    digits: dict[str, int] = field(default_factory=dict)
    day_keys: Sequence[str] = ()
    times: Sequence[str] = ()
    days: Sequence[str] = ()
    flags: Sequence[str] = ()
    money: dict[str, int] = field(default_factory=dict)
    codes: dict[str, Sequence[str]] = field(default_factory=dict)
    order: Sequence[str] = ()


#: Landed sales lines: all columns land as text.
LANDED_SALES = LandedSpec(
    text=["op", "order_id", "customer_id", "sku", "store_id", "employee_id", "payment_method"],
    required=["op", "order_id", "sold_at", "sku", "store_id"],
    lengths={"order_id": 50, "customer_id": 50, "sku": 50, "store_id": 50, "employee_id": 50,
             "payment_method": 50},
    integers=["order_line_number", "quantity"],
    times=["sold_at"],
    money={"unit_price": 12, "discount_amount": 12, "tax_amount": 12, "gross_amount": 14,
           "net_amount": 14},
    codes={"op": ["I", "U", "D"]},
    order=["op", "order_id", "order_line_number", "sold_at", "customer_id", "sku", "store_id",
           "employee_id", "quantity", "unit_price", "discount_amount", "tax_amount",
           "gross_amount", "net_amount", "payment_method"],
)

#: Landed returns.
LANDED_RETURNS = LandedSpec(
    text=["return_id", "order_id", "sku", "customer_id", "store_id", "return_reason", "condition"],
    required=["return_id", "return_date"],
    lengths={"return_id": 50, "order_id": 50, "sku": 50, "customer_id": 50, "store_id": 50,
             "return_reason": 255, "condition": 50},
    integers=["order_line_number", "quantity"],
    digits={"quantity": 10},
    days=["return_date"],
    money={"refund_amount": 12},
    order=["return_id", "order_id", "order_line_number", "return_date", "sku", "customer_id", "store_id",
           "quantity", "refund_amount", "return_reason", "condition"],
)

#: Landed stock counts.
LANDED_COUNTS = LandedSpec(
    text=["sku", "store_id"],
    required=["snapshot_date_key", "sku", "store_id"],
    lengths={"sku": 50, "store_id": 50},
    integers=["on_hand_qty", "on_order_qty", "reserved_qty", "reorder_point"],
    digits={"on_hand_qty": 10, "on_order_qty": 10, "reserved_qty": 10, "reorder_point": 10},
    day_keys=["snapshot_date_key"],
    order=["snapshot_date_key", "sku", "store_id", "on_hand_qty", "on_order_qty", "reserved_qty", "reorder_point"],
)

#: Landed staff records.
LANDED_EMPLOYEES = LandedSpec(
    text=["employee_id", "first_name", "last_name", "email", "job_role", "store_id"],
    required=["employee_id"],
    lengths={"employee_id": 50, "first_name": 100, "last_name": 100, "email": 255, "job_role": 100,
             "store_id": 50},
    days=["hire_date", "term_date"],
    order=["employee_id", "first_name", "last_name", "email", "job_role", "store_id", "hire_date",
           "term_date"],
)

#: Customer change records.
CUSTOMER_FEED = LandedSpec(
    text=["customer_id", "first_name", "last_name", "email", "phone", "segment", "loyalty_tier",
          "address_line_1", "address_line_2", "city", "state", "postal_code", "country"],
    required=["customer_id"],
    lengths={"customer_id": 50, "first_name": 100, "last_name": 100, "email": 255, "phone": 50,
             "segment": 50, "loyalty_tier": 20, "address_line_1": 255, "address_line_2": 255,
             "city": 100, "state": 50, "postal_code": 20, "country": 50},
    order=["customer_id", "first_name", "last_name", "email", "phone", "segment", "loyalty_tier",
           "address_line_1", "address_line_2", "city", "state", "postal_code", "country"],
)

#: Landed product records.
LANDED_PRODUCTS = LandedSpec(
    text=["sku", "product_name", "category", "subcategory", "brand", "model_number"],
    required=["sku"],
    lengths={"sku": 50, "product_name": 255, "category": 100, "subcategory": 100, "brand": 100,
             "model_number": 100},
    money={"unit_cost": 12, "list_price": 12},
    flags=["is_active"],
    days=["launch_date"],
    order=["sku", "product_name", "category", "subcategory", "brand", "model_number", "unit_cost",
           "list_price", "is_active", "launch_date"],
)


def conform(df: DataFrame, spec: LandedSpec, keep: Sequence[str]) -> DataFrame:
    """Typed columns of ``spec.order`` plus ``accepted`` and ``reasons``.

    ``keep`` columns (file name, record number, load time) pass through first.
    Where ``df`` holds the raw text of malformed lines in ``corrupt_record``, such a
    line has the one reason ``corrupt``.
    """
    typed: dict[str, Column] = {}
    reasons: list[Column] = []
    for name in spec.order:
        raw = clean_text(F.col(name).cast("string"))
        problem = None
        if name in spec.money:
            formed, value = to_money(raw, spec.money[name])
            typed[name] = value
            problem = (F.when(raw.isNotNull() & ~formed, "cast")
                       .when(raw.isNotNull() & value.isNull(), "precision"))
        elif name in spec.integers:
            formed = raw.rlike(r"^[+-]?[0-9]+$")
            value = F.when(formed, raw.try_cast("bigint"))
            typed[name] = value
            problem = F.when(raw.isNotNull() & value.isNull(), "cast")
            if name in spec.digits:
                fits = raw.rlike(rf"^[+-]?0*[0-9]{{1,{spec.digits[name]}}}$")
                problem = F.when(formed & ~fits, "precision").otherwise(problem)
        elif name in spec.day_keys:
            value = F.when(raw.rlike(r"^[0-9]{8}\z"),
                           F.when(F.try_to_date(raw, "yyyyMMdd").isNotNull(), raw.cast("int")))
            typed[name] = value
            problem = F.when(raw.isNotNull() & value.isNull(), "cast")
        elif name in spec.times:
            value = to_timestamp_ntz(raw)
            typed[name] = value
            problem = F.when(raw.isNotNull() & value.isNull(), "cast")
        elif name in spec.flags:
            value = F.when(F.lower(raw).isin("true", "false"), F.lower(raw) == "true")
            typed[name] = value
            problem = F.when(raw.isNotNull() & value.isNull(), "cast")
        elif name in spec.days:
            value = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), to_timestamp_ntz(raw, "yyyy-MM-dd").cast("date"))
            typed[name] = value
            problem = F.when(raw.isNotNull() & value.isNull(), "cast")
        else:
            value = raw
            if name in spec.codes:
                value = F.when(raw.isin(*spec.codes[name]), raw)
                problem = F.when(raw.isNotNull() & value.isNull(), "cast")
            if name in spec.lengths:
                too_long = F.when(F.length(raw) > spec.lengths[name], "length")
                problem = too_long if problem is None else F.coalesce(problem, too_long)
            typed[name] = value
        if name in spec.required:
            missing = F.when(raw.isNull(), "null")
            problem = missing if problem is None else F.coalesce(missing, problem)
        if problem is not None:
            reasons.append(F.when(problem.isNotNull(), F.concat(problem, F.lit(":" + name))))
    # Reasons name their column, so none repeats; a filter function would run uncompiled and evaluate every rule anew.
    reason_list = F.array_except(F.array(*reasons), F.array(F.lit(None).cast("string")))
    if "corrupt_record" in df.columns:
        reason_list = F.when(F.col("corrupt_record").isNotNull(), F.array(F.lit("corrupt"))).otherwise(reason_list)
    out = df.select(*keep, *[typed[n].alias(n) for n in spec.order],
                    reason_list.alias("reasons"))
    return (out.withColumn("accepted", F.size("reasons") == 0)
            .select(*keep, *spec.order, "accepted", "reasons"))
