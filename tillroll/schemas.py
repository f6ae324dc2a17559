"""Declared schemas of the warehouse tables.

Column names and order follow the table definitions of the warehouse, in lower
case. Types: surrogate keys and quantities are ``bigint``; date keys are
``int`` in ``yyyyMMdd``; money is ``decimal(12,2)`` or ``decimal(14,2)``;
validity and load times are ``timestamp_ntz``. Text lengths are not enforced
by Parquet, so :mod:`tillroll.operators.conform` checks them.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type"`` text (types used by the warehouse only)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, kind = part.split()
        money = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
        dtype = DecimalType(int(money[1]), int(money[2])) if money else _SIMPLE_TYPES[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


DIM_STORE = _schema(
    "store_key bigint, store_id string, store_name string, store_type string, region string, "
    "district string, address_line_1 string, city string, state string, postal_code string, "
    "country string, open_date date, close_date date, is_active boolean")

DIM_EMPLOYEE = _schema(
    "employee_key bigint, employee_id string, first_name string, last_name string, email string, "
    "job_role string, store_key bigint, hire_date date, term_date date, is_active boolean")

DIM_PRODUCT = _schema(
    "product_key bigint, sku string, product_name string, category string, subcategory string, "
    "brand string, model_number string, unit_cost decimal(12,2), list_price decimal(12,2), "
    "is_active boolean, launch_date date, effective_from timestamp_ntz, "
    "effective_to timestamp_ntz, is_current boolean")

DIM_CUSTOMER = _schema(
    "customer_key bigint, customer_id string, first_name string, last_name string, email string, "
    "phone string, segment string, loyalty_tier string, address_line_1 string, "
    "address_line_2 string, city string, state string, postal_code string, country string, "
    "signup_date date, effective_from timestamp_ntz, effective_to timestamp_ntz, "
    "is_current boolean")

FACT_SALES = _schema(
    "sale_key bigint, order_id string, order_line_number bigint, date_key int, "
    "customer_key bigint, product_key bigint, store_key bigint, employee_key bigint, "
    "quantity bigint, unit_price decimal(12,2), discount_amount decimal(12,2), "
    "tax_amount decimal(12,2), gross_amount decimal(14,2), net_amount decimal(14,2), "
    "payment_method string, load_timestamp timestamp_ntz")

FACT_RETURNS = _schema(
    "return_key bigint, sale_key bigint, date_key int, product_key bigint, customer_key bigint, "
    "store_key bigint, quantity bigint, refund_amount decimal(12,2), return_reason string, "
    "condition string, load_timestamp timestamp_ntz")

#: The stored returns fact also names the landed record of each row, so a repeated load is noticed.
STORED_RETURNS = StructType(FACT_RETURNS.fields + _schema(
    "return_id string, slip_id string, item_no int").fields)

FACT_INVENTORY = _schema(
    "snapshot_date_key int, product_key bigint, store_key bigint, on_hand_qty bigint, "
    "on_order_qty bigint, reserved_qty bigint, reorder_point bigint, "
    "inventory_value decimal(14,2), load_timestamp timestamp_ntz")

#: The text columns of a landed sales file, in file order (all read as strings).
LANDED_SALES_TEXT_COLUMNS = [
    "op", "order_id", "order_line_number", "sold_at", "customer_id", "sku", "store_id",
    "employee_id", "quantity", "unit_price", "discount_amount", "tax_amount", "gross_amount",
    "net_amount", "payment_method",
]

TABLES = {
    "dim_store": DIM_STORE,
    "dim_employee": DIM_EMPLOYEE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
    "fact_returns": FACT_RETURNS,
    "fact_inventory": FACT_INVENTORY,
}

#: Business columns of the sales fact, in table order.
FACT_SALES_COLUMNS = [f.name for f in FACT_SALES.fields]
