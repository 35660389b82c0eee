"""File sinks: Parquet tables with idempotent partition replacement.

Re-running a write for the same partitions replaces them instead of
appending again, so a replayed load cannot duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to a Parquet table (each run adds its rows again)."""
    df.write.mode("append").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned Parquet table with an explicit schema.

    Without a schema, partition values such as ``20260303`` would be inferred
    as integers.
    """
    return spark.read.schema(schema).parquet(path)


def replace_groups(df: DataFrame, groups: DataFrame, path: str) -> None:
    """Replace every partition that ``groups`` names, also those without rows in ``df``.

    ``groups`` has the partition column alone.  An overwrite of partitions
    leaves those alone that get no rows, so these, which are few, are
    overwritten one by one with files that hold none.
    """
    (column,) = groups.columns
    replace_partitions(df, path, [column])
    for (value,) in groups.distinct().join(df.select(column).distinct(), column, "left_anti").collect():
        if value is not None:
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")
