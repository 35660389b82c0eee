"""Exact copies of documents, found with counting quotient filters.

Every partition builds one filter of its texts' 64-bit fingerprints.  The
leading 16 bits (quotient) name a run and are not stored: marks tell where each
run ends, and a run lists only the other 48 bits (remainders) in order, with the
counts of those seen again.  Filters of different partitions merge by their
ordered remainders without loss.  Fingerprints counted more than once send
their texts to a comparison by bytes; all other texts are known to be single.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.bit_maps import PLACE_BITS, bit_map, marked
from crumbtrail.llm.tables import read, staged
from crumbtrail.llm.words import small_batches

#: A filter is stored and merged in blocks of 16 runs, which the first 12 bits number.
BLOCK_BITS = 12
RUN_BITS = 4
REMAINDER_BITS = 64 - BLOCK_BITS - RUN_BITS
_BLOCK_SCHEMA = "block int, run_ends binary, remainders binary, repeated binary, counts binary"
#: Fingerprints that wait to be sorted into a partition's filter.
_WAITING = 1 << 20
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    for batch in small_batches(batches):
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        yield batch.column(0).to_pylist(), [(text or b"").translate(_LOWER) for text in texts]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _normalised(batches):
        digests = [hashlib.sha256(text).hexdigest() for text in texts]
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "text_sha256"])


def filter_blocks(prints: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """Blocks of a filter of distinct, ordered fingerprints: number, run ends, remainders, places counted again, counts."""
    blocks = (prints >> np.uint64(64 - BLOCK_BITS)).astype(np.int64)
    borders = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(prints)]
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        if a == b:
            continue
        part, times = prints[a:b], counts[a:b]
        runs = (part >> np.uint64(REMAINDER_BITS)) & np.uint64((1 << RUN_BITS) - 1)
        ends = np.searchsorted(runs, np.arange(1 << RUN_BITS, dtype=np.uint64), "right").astype("<u4")
        # The low six bytes of a fingerprint are its remainder.
        remainders = part.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : REMAINDER_BITS // 8]
        again = np.flatnonzero(times > 1)
        yield int(blocks[a]), ends.tobytes(), remainders.tobytes(), again.astype("<u4").tobytes(), times[again].astype("<u8").tobytes()


def block_run(block: int, run_ends: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a block, whole again, and their counts."""
    sizes = np.diff(np.frombuffer(run_ends, "<u4").astype(np.int64), prepend=0)
    quotients = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), sizes) | np.uint64(block << RUN_BITS)
    whole = np.zeros((len(quotients), 8), np.uint8)
    whole[:, : REMAINDER_BITS // 8] = np.frombuffer(remainders, np.uint8).reshape(-1, REMAINDER_BITS // 8)
    times = np.ones(len(quotients), np.uint64)
    times[np.frombuffer(repeated, "<u4")] = np.frombuffer(counts, "<u8")
    return whole.view("<u8").ravel() | quotients << np.uint64(REMAINDER_BITS), times


def _build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of a partition, by blocks."""
    held = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    waiting: list[np.ndarray] = []

    def sorted_in() -> tuple[np.ndarray, np.ndarray]:
        prints, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return merge_runs([held, (prints, counts)])

    for batch in batches:
        waiting.append(np.array([int(x[:16], 16) for x in batch.column(0).to_pylist()], np.uint64))
        if sum(map(len, waiting)) >= _WAITING:
            held, waiting = sorted_in(), []
    if waiting:
        held = sorted_in()
    for number, *parts in filter_blocks(*held):
        columns = [pa.array([number], pa.int32()), *[pa.array([part], pa.binary()) for part in parts]]
        yield pa.record_batch(columns, ["block", "run_ends", "remainders", "repeated", "counts"])


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One ordered list of fingerprints with summed counts from several."""
    prints = np.concatenate([run[0] for run in runs])
    if not len(prints):
        return prints, np.zeros(0, np.uint64)
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], np.concatenate([run[1] for run in runs]).astype(np.uint64)[order]
    first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
    return prints[first], np.add.reduceat(counts, first)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters' parts of each block, which come together, and return the places of what was counted twice."""

    def places(runs: list) -> pa.RecordBatch:
        prints, counts = merge_runs(runs)
        return pa.record_batch([pa.array(_place(prints[counts > 1]).astype(np.int64))], ["place"])

    at, runs = None, []
    for batch in batches:
        for block, *parts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if block != at:
                if runs:
                    yield places(runs)
                at, runs = block, []
            runs.append(block_run(block, *parts))
            if len(runs) == 256:
                runs = [merge_runs(runs)]
    if runs:
        yield places(runs)


def _place(prints: np.ndarray) -> np.ndarray:
    """Leading bits of fingerprints: more repeated texts than places only route more single texts."""
    return prints >> np.uint64(64 - PLACE_BITS)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are, after lower-casing A-Z; null counts
    as empty.  Of equal texts the largest ``doc_id`` stays; a null one is the
    smallest.  Rows with the same
    text and ``doc_id`` are copies of each other and all marked as kept.  Other
    columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    digests = staged(docs.mapInArrow(_digests, "doc_id long, text_sha256 string"), "digests")
    filters = digests.select("text_sha256").mapInArrow(_build_filter, _BLOCK_SCHEMA)
    merged = filters.repartition("block").sortWithinPartitions("block").mapInArrow(_repeated, "place long")
    sent = spark.sparkContext.broadcast(bit_map(merged, F.col("place")))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _normalised(batches):
            prints = np.array([int.from_bytes(hashlib.sha256(text).digest()[:8], "big") for text in texts], np.uint64)
            found = np.flatnonzero(marked(sent.value, _place(prints).astype(np.int64))).tolist()
            columns = [pa.array([ids[i] for i in found], pa.int64()), pa.array([texts[i].decode() for i in found], pa.string())]
            yield pa.record_batch(columns, ["doc_id", "text"])

    groups = (
        docs.mapInArrow(routed, "doc_id long, text string")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read(spark, tables_dir, "documents"))
