"""From raw documents to token files for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written and read again before the next one.  All but the last return the
columns of the ``documents`` table.  Null and empty texts, repeated rows and
empty tables pass through every stage as its operator states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm import decontamination, mixing, near_copies, quality, token_files
from crumbtrail.llm.tables import read, staged


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, learned from the ``labels`` table."""
    return quality.drop_poor(docs, quality.learn_quality(docs, read(spark, tables_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that passages of the ``benchmark`` table contaminate."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their weights; none is dropped."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files in a training order and return each document's place, length and ids from them.

    The order is one permutation of all rows, so every stretch of the files
    has the sources' weights and repeats of a document lie far apart.  The
    seed is fixed: a task that is run again draws the same places.
    """
    return token_files.encoded(spark, docs, order=F.rand(seed=7))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
