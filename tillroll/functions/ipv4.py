"""IPv4 addresses and CIDR ranges as column expressions.

An address is well formed when it is exactly four dot-separated decimal parts
of one to three digits, each at most 255. A range is ``a.b.c.d/n`` with such
an address and ``n`` from 0 to 32. Both become 32-bit values in a ``bigint``,
so "the first n bits are equal" is an equality of right shifts, which an
equi-join can use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"([0-9]{1,3})"
ADDRESS_PATTERN = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}\z"
RANGE_PATTERN = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}/([0-9]{{1,2}})\z"


def _value(c: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(c, pattern, i).cast("bigint") for i in range(1, 5)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    value = (F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
             + F.shiftleft(parts[2], 8) + parts[3])
    return F.when(c.rlike(pattern) & in_range, value)


def address_value(c: Column) -> Column:
    """The 32-bit value of a well-formed address, NULL otherwise."""
    return _value(c, ADDRESS_PATTERN)


def range_value(c: Column) -> Column:
    """The 32-bit network address of a well-formed range, NULL otherwise."""
    bits = F.regexp_extract(c, RANGE_PATTERN, 5).cast("int")
    return F.when(bits <= 32, _value(c, RANGE_PATTERN))


def range_bits(c: Column) -> Column:
    """The prefix length of a well-formed range, NULL otherwise."""
    bits = F.regexp_extract(c, RANGE_PATTERN, 5).cast("int")
    return F.when(c.rlike(RANGE_PATTERN) & (bits <= 32) & range_value(c).isNotNull(), bits)


def prefix(value: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a 32-bit value (as a right shift)."""
    shift = F.lit(32 - bits) if isinstance(bits, int) else (F.lit(32) - bits).cast("int")
    return F.call_function("shiftright", value, shift)
