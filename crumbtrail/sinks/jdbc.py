"""Append cleaned breadcrumbs to a relational table over JDBC.

Rows are written in parallel by partition (``numPartitions``) and in batches
(``batchsize``); each partition commits on its own, so a failed job can
leave some partitions written.  Load each batch into a staging table named
for it and publish from there in one transaction when exactly-once matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbtrail.plans.cleaning import BREADCRUMB_COLUMNS


def finite_or_null(df: DataFrame, column: str) -> DataFrame:
    """Replace infinite values, which relational targets often refuse, with null."""
    c = F.col(column)
    return df.withColumn(column, F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c))


def append_breadcrumbs(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    """Append the five loaded columns to ``table``; non-finite speeds become NULL."""
    rows = finite_or_null(df.select(*BREADCRUMB_COLUMNS), "speed")
    writer = rows.write.mode("append").option("batchsize", str(batchsize))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})
