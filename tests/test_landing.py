"""Raw files of three formats: nothing is lost, and every reject has its reasons."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillroll.operators.conform import clean_text

LOADED_AT = "2025-01-01 00:00:00"


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="\n") as out:
        out.write("".join(f"{line}\n" for line in lines))


def test_text_is_trimmed_without_a_regular_expression(spark):
    rows = spark.createDataFrame([(" \t\n\x0b\f\r a  b \r\n",), ("\u00a0c",), (" \n",), ("",), (None,)], "t string")
    trimmed = rows.select(clean_text(F.col("t")))
    assert [r[0] for r in trimmed.collect()] == ["a  b", "\u00a0c", None, None, None]
    assert "regexp" not in trimmed._jdf.queryExecution().analyzed().toString()
