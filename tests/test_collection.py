"""Collection jobs against plain-Python readings of the same tables."""

from __future__ import annotations

import csv
import http.client
import io
import json
import re
import urllib.request
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crumbtrail.functions.readings import one_json_value


def _rows(spark, path, cols):
    return [tuple(r) for r in spark.read.parquet(path).select(*cols).collect()]


def _outcome(status, charset, body):
    if status is None:
        return "transport_error", None, None
    if status != 200:
        return "http_error", None, None
    if body is None:
        return "bad_body", None, None
    try:
        text = bytes(body).decode(charset or "utf-8")
        value = json.loads(text)
    except (ValueError, LookupError):
        return "bad_body", None, None
    if value is None or value == []:
        return "empty", 0, None
    if not isinstance(value, list):
        return "bad_body", None, None
    return "ok", len(value), value


def test_only_one_whole_json_value_counts(spark):
    # Made-up texts; the broken ones would pass a parser that stops at the end of the first value.
    broken = ["", " ", '{"a":1},0] junk', '[{"a":1}],0] junk', '{"a":1}{"b":2}', '{"a":1', "1,2", "[1]]", None, "'a'"]
    whole = ['{"a":1}', " [1, 2]\n", "null", '"a"', "NaN", "0", "[]", '"x],0]"']
    rows = spark.createDataFrame([(text,) for text in broken + whole], "text string")
    got = [row[0] for row in rows.select(one_json_value(F.col("text"))).collect()]
    assert got == [False] * len(broken) + [True] * len(whole)

