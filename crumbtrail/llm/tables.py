"""Reading tables and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.session import fresh_folder
from crumbtrail.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The rows are then computed once, however often they are read, and the
    loss of an executor costs only the tasks it ran.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Stands for a null id inside operators that order or link documents by id.
NO_ID = -(1 << 63)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of documents, with ``NO_ID`` for a null id."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")


def real_id(column: str) -> Column:
    """An id column with nulls in place of ``NO_ID``."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)


def drawn(rows: DataFrame, about: int) -> DataFrame:
    """About ``about`` of the rows, or all if they are fewer, chosen by a hash of their ``doc_id``."""
    share = min(1.0, about / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
