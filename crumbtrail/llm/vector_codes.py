"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are fitted by Lloyd's rounds on whole numbers.  A part keeps the
distance to its entry from round to round.  While that entry stays where it is,
only entries that moved can come nearer, so only those are compared; the
other parts are compared with all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read, staged
from crumbtrail.llm.vectors import products, usable, whole_numbers

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are multiplied by this and rounded down.
SCALE = 1024


def _nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each row of ``values``, and its squared distance."""
    distance = np.square(entries).sum(axis=1).astype(np.int64) - 2 * products(values, entries)
    best = distance.argmin(axis=1)
    own = np.square(values).sum(axis=1).astype(np.int64)
    return best, own + np.take_along_axis(distance, best[:, None], 1)[:, 0]


def _assigned(
    values: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Codes and distances of one part's values after the entries marked in ``moved`` have changed."""
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    codes[lost], distances[lost] = _nearest(values[lost], entries)
    changed = np.flatnonzero(moved)
    held = np.flatnonzero(~lost)
    if len(changed) and len(held):
        rival, distance = _nearest(values[held], entries[changed])
        rival = changed[rival]
        nearer = (distance < distances[held]) | ((distance == distances[held]) & (rival < codes[held]))
        codes[held[nearer]], distances[held[nearer]] = rival[nearer], distance[nearer]
    return codes, distances


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()).cast(kind))


def _assign(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, moved: np.ndarray, first: bool
) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    for batch in batches:
        if not batch.num_rows:
            continue
        values = whole_numbers(batch["embedding"], SCALE) if first else _matrix(batch["numbers"]).astype(np.float64)
        # Before the first round every part counts as lost, so these are never read.
        old = np.zeros((2, batch.num_rows, parts), np.int64)
        codes, distances = old if first else (_matrix(batch["codes"]), _matrix(batch["distances"]))
        found = [
            _assigned(values[:, p * width : (p + 1) * width], codes[:, p], distances[:, p], codebooks[p], moved[p])
            for p in range(parts)
        ]
        codes, distances = (np.stack(columns, axis=1) for columns in zip(*found, strict=True))
        lists = [_lists(values, pa.int32()), _lists(codes, pa.int32()), _lists(distances, pa.int64())]
        yield pa.record_batch(
            [batch["vec_id"], batch["label"], *lists], ["vec_id", "label", "numbers", "codes", "distances"]
        )


def _partial_sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Per used entry of a task's rows: its place among all, and the number and componentwise sum of its parts."""
    parts, entries, width = shape
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        numbers, codes = _matrix(batch["numbers"]), _matrix(batch["codes"])
        for p in range(parts):
            order = np.argsort(codes[:, p], kind="stable")
            used, first = np.unique(codes[order, p], return_index=True)
            if len(used):
                sums[p, used, 0] += np.diff(np.append(first, len(order)))
                sums[p, used, 1:] += np.add.reduceat(numbers[order, p * width : (p + 1) * width], first)
    sums = sums.reshape(parts * entries, width + 1)
    used = np.flatnonzero(sums[:, 0])
    yield pa.record_batch([pa.array(used.astype(np.int32)), _lists(sums[used], pa.int64())], ["entry", "sums"])


def _moved_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    shape = codebooks.shape
    partial = state.select("numbers", "codes").mapInArrow(
        lambda batches: _partial_sums(batches, shape), "entry int, sums array<long>"
    )
    totals = partial.groupBy("entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(shape[2] + 1)]).alias("sums"))
    table = totals.toArrow().combine_chunks()
    result = codebooks.reshape(-1, shape[2]).copy()
    if table.num_rows:
        sums = _matrix(table["sums"].combine_chunks())
        result[table["entry"].to_numpy()] = sums[:, 1:] // sums[:, :1]
    return result.reshape(shape)


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as whole numbers by part, entry and component.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  The result has vec_id, label, ``codes`` (the entry of each part)
    and ``distances`` (squared, per part).  Each codebook starts as that part
    of the ``ENTRIES`` smallest ids, or of all if they are fewer, and an entry
    that no part uses stays.  Of entries equally near the first counts.

    Rows whose vector is not whole (see :func:`crumbtrail.llm.vectors.usable`)
    are left out.  Repeated rows each count; a null id gets a code but starts
    no entry.  The length of the vectors must be a multiple of ``PARTS``.
    """
    rows = usable(vectors.select("vec_id", "label", "embedding"))
    label = rows.schema["label"].dataType.simpleString()
    start = rows.filter("vec_id is not null").orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").toArrow()
    schema = f"vec_id long, label {label}, numbers array<int>, codes array<int>, distances array<long>"
    if not start.num_rows:
        return vectors.sparkSession.createDataFrame([], schema).drop("numbers"), np.zeros((PARTS, 0, 0), np.int64)
    chosen = whole_numbers(start["embedding"].combine_chunks(), SCALE).astype(np.int64)
    if chosen.shape[1] % PARTS:
        raise ValueError(f"vectors of {chosen.shape[1]} components have no {PARTS} equal parts")
    codebooks = np.stack(np.split(chosen, PARTS, axis=1))

    def assigned(state: DataFrame, moved: np.ndarray, first: bool) -> DataFrame:
        books = codebooks
        return staged(state.mapInArrow(lambda batches: _assign(batches, books, moved, first), schema), "vector_codes")

    state = assigned(rows, np.ones(codebooks.shape[:2], bool), True)
    for _ in range(ROUNDS):
        before, codebooks = codebooks, _moved_entries(state, codebooks)
        state = assigned(state, (codebooks != before).any(axis=2), False)
    return state.drop("numbers"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors, those of their label, and the codebooks' checksum."""
    state, codebooks = encode_vectors(read(spark, tables_dir, "embeddings"))
    written = ",".join(map(str, codebooks.ravel().tolist()))
    digits = [F.lower(F.lpad(F.hex(F.col("codes")[p]), 2, "0")) for p in range(PARTS)]
    coded = state.select(
        "vec_id", "label", F.concat(*digits).alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"),
    )
    per_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"),
    )
