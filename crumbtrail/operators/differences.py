"""Where two tables differ, found by checksums of ever smaller parts.

Equal tables are told by one small aggregate each.  Only parts whose checksums
differ are divided further, so rows are neither sorted nor matched.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbtrail.session import saved


def row_checksum(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row's values as a decimal, so that sums of it do not overflow.

    Spark's hash passes over nulls; the flags tell which value was missing.
    """
    return F.xxhash64(*columns, *[F.col(name).isNull() for name in columns]).cast("decimal(20,0)")


def differing_parts(first: DataFrame, second: DataFrame, levels: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Parts in which the rows of two tables differ: ``levels``, ``first_rows`` and ``second_rows``.

    Both tables have ``levels``, from the coarsest to the finest, and
    ``columns``, which are compared.  The order of rows does not matter, their
    number of copies does; nulls equal nulls.  Both are read once for each
    level, after the first only in parts that differ, so they should be stored
    tables.  Equal tables, also empty ones, give no rows.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        checksum = (row_checksum(columns) * F.lit(sign)).cast("decimal(20,0)")
        return rows.select(*levels, F.lit(sign).alias("_sign"), checksum.alias("_checksum"))

    rows = signed(first, 1).unionByName(signed(second, -1))
    found = None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        inside = rows
        if found is not None:
            same = reduce(Column.__and__, [F.col(f"r.{key}").eqNullSafe(F.col(f"f.{key}")) for key in keys[:-1]])
            inside = rows.alias("r").join(found.alias("f"), same, "left_semi")
        parts = inside.groupBy(*keys).agg(
            F.count_if(F.col("_sign") > 0).alias("first_rows"), F.count_if(F.col("_sign") < 0).alias("second_rows"),
            F.sum("_checksum").alias("_rest"),
        )
        found = saved(parts.filter("_rest != 0 or first_rows != second_rows").drop("_rest"), "differing_parts")
    return found
