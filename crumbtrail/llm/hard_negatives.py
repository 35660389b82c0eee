"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors are compared with all rows in blocks.  Each task keeps only the pairs
that can still be part of the answer; these are shuffled by anchor and sorted
by falling score within it, so that one pass over the sorted pairs opens a
window at every positive and fills it with the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read, staged
from crumbtrail.llm.vectors import products, usable, whole_numbers

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of its positive's.
LEAST_PERCENT = 50
MOST_PERCENT = 95
#: Components are multiplied by this and rounded down before they are compared.
SCALE = 256
#: Anchors sent to all tasks at a time, and rows compared with a number of them at once.
ANCHORS_AT_ONCE = 1 << 14
_ANCHOR_TILE = 1 << 10
_ROW_TILE = 1 << 12

#: Below every score, also once that is multiplied by the width of a tile.
_NONE = -(1 << 62)
_PAIR_SCHEMA = "anchor_id long, vec_id long, score long"
_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


class _Best:
    """The best rows seen for each of a number of searches: highest score first, then smallest id."""

    def __init__(self, searches: int, size: int):
        self.size = size
        self.score = np.full((searches, size), _NONE)
        self.vec_id = np.zeros((searches, size), np.int64)
        self.row = np.zeros((searches, size), np.int64)

    def add(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, row: int) -> None:
        """Take in ``allowed`` rows for the searches from ``first`` on; ``ids`` ascend, ``row`` numbers the first."""
        allowed = allowed & (scores >= self.score[first : first + len(scores), -1:])
        found = np.flatnonzero(allowed.any(axis=1))
        if not len(found):
            return
        width = len(ids)
        # Equal scores differ by their place, so the best are unambiguous.
        keys = np.where(allowed[found], scores[found] * width + np.arange(width)[::-1], _NONE)
        if width > self.size:
            keys = np.partition(keys, width - self.size, axis=1)[:, width - self.size :]
        place = width - 1 - keys % width
        at = first + found
        score = np.concatenate([self.score[at], np.where(keys == _NONE, _NONE, keys // width)], axis=1)
        vec_id = np.concatenate([self.vec_id[at], ids[place]], axis=1)
        number = np.concatenate([self.row[at], row + place], axis=1)
        order = np.lexsort((vec_id, -score), axis=1)[:, : self.size]
        self.score[at] = np.take_along_axis(score, order, 1)
        self.vec_id[at] = np.take_along_axis(vec_id, order, 1)
        self.row[at] = np.take_along_axis(number, order, 1)

    def rows(self, searches: np.ndarray) -> list[np.ndarray]:
        """The search's own id, the row's id, its score and its number, for every row kept."""
        found = self.score != _NONE
        owner = np.broadcast_to(searches[:, None], found.shape)
        return [owner[found], self.vec_id[found], self.score[found], self.row[found]]


def _pairs(
    batches: Iterator[pa.RecordBatch], anchors: dict[str, np.ndarray], low: np.ndarray | None, high: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """The best pairs of the anchors with a task's rows.

    Without bounds these are the nearest rows of the same label; with them the
    nearest rows of another label between each pair of bounds.
    """
    ids, labels, values = anchors["vec_id"], anchors["label"], anchors["values"]
    searches = [_Best(len(ids), POSITIVES)] if low is None else [_Best(len(ids), NEGATIVES) for _ in low]
    done = 0
    for batch in batches:
        order = np.argsort(batch["vec_id"].to_numpy(), kind="stable")
        row_ids, row_labels = batch["vec_id"].to_numpy()[order], batch["label"].to_numpy()[order]
        rows = whole_numbers(batch["embedding"], SCALE)[order]
        reach = max(1.0, np.abs(rows).max(initial=0) * np.abs(values).max(initial=0) * values.shape[1])
        width = int(max(1, min(_ROW_TILE, (1 << 61) / reach)))
        for start in range(0, len(rows), width):
            tile = slice(start, start + width)
            for first in range(0, len(ids), _ANCHOR_TILE):
                some = slice(first, first + _ANCHOR_TILE)
                scores = products(values[some], rows[tile])
                alike = labels[some, None] == row_labels[tile]
                if low is None:
                    alike &= ids[some, None] != row_ids[tile]
                    searches[0].add(first, scores, alike, row_ids[tile], done + start)
                    continue
                for search, least, most in zip(searches, low, high, strict=True):
                    inside = (scores >= least[some, None]) & (scores <= most[some, None]) & ~alike
                    search.add(first, scores, inside, row_ids[tile], done + start)
        done += len(rows)
    found = [np.concatenate(column) for column in zip(*(search.rows(ids) for search in searches), strict=True)]
    # A row can serve several positives of an anchor; it is sent once.
    _, once = np.unique(np.stack([found[0], found[3]]), axis=1, return_index=True)
    yield pa.record_batch([pa.array(column[once]) for column in found[:3]], ["anchor_id", "vec_id", "score"])


def _bounds(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score of a negative for positives of these scores."""
    return -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100


def _negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read pairs by anchor and falling score; give each positive the first negatives of its window."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for anchor_id, score, negative, vec_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([vec_id, score, *_bounds(score), 0])
                continue
            for window in windows:
                positive_id, positive_score, least, most, taken = window
                if taken < NEGATIVES and least <= score <= most:
                    window[4] += 1
                    out.append((anchor_id, positive_id, taken + 1, vec_id, positive_score, score))
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _RESULT_TYPES, strict=True)]
            yield pa.record_batch(columns, _RESULT_NAMES)


def _nearest(pairs: DataFrame) -> DataFrame:
    """The anchors' positives among the pairs that tasks found."""
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("place", place).filter(F.col("place") <= POSITIVES)


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in reach.

    Both tables have ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    other columns are ignored.  An anchor's positives are its ``POSITIVES``
    best other rows of its label; a positive's negatives are the first
    ``NEGATIVES`` whose score lies between the two percentages of its own.
    Higher scores come first, ties by the smaller ``vec_id``.

    Rows with a null id or label, or a vector that is not whole (see
    :func:`crumbtrail.llm.vectors.usable`), take no part.  Rows that share an
    ``vec_id`` each count; of anchors that do, the smallest label and vector
    counts.  Anchors without positives, and positives without negatives, give
    no row.
    """
    spark = rows.sparkSession
    columns = ["vec_id", "label", "embedding"]
    rows = usable(rows.select(*columns).dropna(subset=["vec_id", "label"])).withColumn("label", F.col("label").cast("long"))
    anchors = usable(anchors.select(*columns).dropna(subset=["vec_id", "label"]))
    single = anchors.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("a"))
    single = staged(single.select("vec_id", "a.*"), "anchors")
    blocks = -(-single.count() // ANCHORS_AT_ONCE)
    found = spark.createDataFrame([], _PAIR_SCHEMA + ", negative boolean")
    for block in range(blocks):
        table = single.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        sent = {name: table[name].to_numpy() for name in ("vec_id", "label")}
        sent["values"] = whole_numbers(table["embedding"].combine_chunks(), SCALE)
        shared = spark.sparkContext.broadcast(sent)
        near = rows.mapInArrow(lambda batches, s=shared: _pairs(batches, s.value, None, None), _PAIR_SCHEMA)
        near = staged(_nearest(near), "positives")
        nearest = near.toArrow()
        score = np.full((POSITIVES, len(sent["vec_id"])), _NONE)
        order = np.argsort(sent["vec_id"])
        at = order[np.searchsorted(sent["vec_id"], nearest["anchor_id"].to_numpy(), sorter=order)]
        score[nearest["place"].to_numpy() - 1, at] = nearest["score"].to_numpy()
        low, high = _bounds(np.maximum(score, -1))
        bounds = spark.sparkContext.broadcast((low, high))
        far = rows.mapInArrow(lambda batches, s=shared, b=bounds: _pairs(batches, s.value, *b.value), _PAIR_SCHEMA)
        found = found.unionByName(near.drop("place").withColumn("negative", F.lit(False)))
        found = found.unionByName(staged(far, "negatives").withColumn("negative", F.lit(True)))
    ordered = found.select("anchor_id", "score", "negative", "vec_id").repartition("anchor_id")
    return ordered.sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id").mapInArrow(
        _negatives, _RESULT_SCHEMA
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth row of ``embeddings``; every seventh row counts under the next of ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(rows, rows.filter(F.col("vec_id") % 50 == 0))


_RESULT_NAMES = [field.split()[0] for field in _RESULT_SCHEMA.split(", ")]
_RESULT_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
