"""Calendar expressions and the date dimension.

Date keys are ``int`` values ``yyyyMMdd``. A key is a *valid day* when it names
a real calendar day inside the calendar's span; every other key (0, 19000101
outside the span, 20230230, 20991231) matches no day. Decoding is a pure
column expression, so it stays inside whole-stage code generation and needs no
join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Span of the warehouse calendar (inclusive).
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2027-12-31"

#: Holidays of the calendar as month-day pairs: New Year's Day, Independence Day, Christmas Day.
HOLIDAYS = ("01-01", "07-04", "12-25")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(key: str | Column) -> Column:
    """The date a ``yyyyMMdd`` key names (years 1000-9999), or NULL when it names no real day."""
    k = _col(key)
    return F.when(k.between(10000101, 99991231), F.try_to_date(k.cast("string"), "yyyyMMdd"))


def day_of_key(key: str | Column, start: str = CALENDAR_START,
               end: str = CALENDAR_END) -> Column:
    """The date a ``yyyyMMdd`` key names, or NULL when it is not a day in [start, end]."""
    day = calendar_day(key)
    return F.when(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")), day)


def key_of_day(day: str | Column) -> Column:
    """The ``yyyyMMdd`` key of a date or timestamp."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def fiscal_period(day: str | Column, fiscal_start_month: int = 1) -> Column:
    """``FY<year>-P<nn>``: fiscal year named for the calendar year it ends in."""
    d = _col(day)
    shifted = F.add_months(d, 12 - fiscal_start_month + 1) if fiscal_start_month != 1 else d
    period = ((F.month(d) - fiscal_start_month + 12) % 12) + 1
    return F.concat(F.lit("FY"), F.year(shifted).cast("string"), F.lit("-P"),
                    F.lpad(period.cast("string"), 2, "0"))


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                   holidays: tuple[str, ...] = HOLIDAYS, fiscal_start_month: int = 1) -> DataFrame:
    """One row per day of [start, end] with its calendar parts.

    ISO weekday (Monday = 1), full English month and day names, weekend
    (Saturday, Sunday), holiday by month-day and the fiscal period. The row
    count is fixed by the span, so joins may broadcast it safely.
    """
    first = _dt.date.fromisoformat(start)
    days = (_dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    iso_weekday = F.weekday(F.col("date")) + 1
    return (spark.range(days)
            .select(d.alias("date"))
            .select(
                key_of_day("date").alias("date_key"),
                F.col("date"),
                F.dayofmonth("date").alias("day"),
                F.month("date").alias("month"),
                F.date_format("date", "MMMM").alias("month_name"),
                F.quarter("date").alias("quarter"),
                F.year("date").alias("year"),
                iso_weekday.alias("day_of_week"),
                F.date_format("date", "EEEE").alias("day_name"),
                (iso_weekday >= 6).alias("is_weekend"),
                F.date_format("date", "MM-dd").isin(*holidays).alias("is_holiday"),
                fiscal_period("date", fiscal_start_month).alias("fiscal_period"),
            ))
