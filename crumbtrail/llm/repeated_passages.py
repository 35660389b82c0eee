"""Removal of word passages that documents share.

A window is 20 consecutive words.  Partitions count their windows in count-min
sketches, which are merged; an estimate is never below the true count, so a
window that is estimated once is single.  A second pass groups only the other
windows exactly, finds the first occurrence of each, and removes the words of
the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbtrail.llm.tables import keyed_texts, read, real_id
from crumbtrail.llm.words import mix, sequence_hashes, small_batches, split_words, window_starts

WINDOW = 20
#: The sketch has two rows of so many bits' worth of counters.  What is sent to
#: tasks is one bit a counter, 128 MB in all before compression.  With far more windows than
#: counters, more single windows reach the exact grouping; none is lost.
ROW_BITS = 29
SKETCH_ROWS = 2
_SLICE_BITS = 22
_FLUSH = 1 << 21


def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every window of a batch with its texts in column 1."""
    words = split_words(batch.column(1))
    starts = window_starts(words.first, WINDOW)
    texts = np.repeat(np.arange(batch.num_rows), np.maximum(np.diff(words.first) - WINDOW + 1, 0))
    return sequence_hashes(words.hashes(), WINDOW)[starts], texts, starts - words.first[texts]


def _counters(hashes: np.ndarray, row: int) -> np.ndarray:
    return ((hashes >> np.uint64(row * 32)) & np.uint64((1 << ROW_BITS) - 1)).astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches of some million windows each, as the ordered numbers of the counters they raise."""
    packer = zstandard.ZstdCompressor(level=1)

    def packed(hashes: np.ndarray) -> pa.RecordBatch:
        slices, contents = [], []
        for row in range(SKETCH_ROWS):
            raised = np.sort(_counters(hashes, row))
            cuts = np.searchsorted(raised, np.arange(1, 1 << (ROW_BITS - _SLICE_BITS), dtype=np.uint32) << _SLICE_BITS)
            for number, part in enumerate(np.split(raised, cuts)):
                if len(part):
                    slices.append(row << (ROW_BITS - _SLICE_BITS) | number)
                    steps = np.diff(part & np.uint32((1 << _SLICE_BITS) - 1), prepend=np.uint32(0)).astype("<u4")
                    # The low and high bytes apart compress better.
                    contents.append(packer.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes()))
        return pa.record_batch([pa.array(slices, pa.int32()), pa.array(contents, pa.binary())], ["slice", "raised"])

    held: list[np.ndarray] = []
    for batch in small_batches(batches):
        held.append(windows(batch)[0])
        if sum(map(len, held)) >= _FLUSH:
            yield packed(np.concatenate(held))
            held = []
    if held:
        yield packed(np.concatenate(held))


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the counters above one, by slice; the parts of a slice come together."""
    unpacker = zstandard.ZstdDecompressor()
    at, once, more = None, np.zeros(0, bool), np.zeros(0, bool)

    def bits() -> pa.RecordBatch:
        content = np.packbits(more, bitorder="little").tobytes()
        return pa.record_batch([pa.array([at], pa.int32()), pa.array([content], pa.binary())], ["slice", "bits"])

    for batch in batches:
        for number, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if number != at:
                if more.any():
                    yield bits()
                at, once, more = number, np.zeros(1 << _SLICE_BITS, bool), np.zeros(1 << _SLICE_BITS, bool)
            steps = np.frombuffer(unpacker.decompress(content), np.uint8).reshape(4, -1).T
            raised = np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype=np.uint32)
            more[raised[1:][raised[1:] == raised[:-1]]] = True
            more[raised] |= once[raised]
            once[raised] = True
    if more.any():
        yield bits()


def repeated_counters(docs: DataFrame) -> list[bytes]:
    """Per sketch row, a compressed bit map of the counters above one over all windows of ``docs``."""
    parts = docs.mapInArrow(_sketch, "slice int, raised binary").repartition("slice").sortWithinPartitions("slice")
    size = 1 << (_SLICE_BITS - 3)
    rows = [bytearray(1 << (ROW_BITS - 3)) for _ in range(SKETCH_ROWS)]
    for found in parts.mapInArrow(_merge_sketches, "slice int, bits binary").toLocalIterator():
        row, number = divmod(found.slice, 1 << (ROW_BITS - _SLICE_BITS))
        rows[row][number * size : (number + 1) * size] = found.bits
    packer = zstandard.ZstdCompressor(level=1)
    return [packer.compress(row) for row in rows]


def later_windows(docs: DataFrame) -> DataFrame:
    """Windows whose words also start earlier: doc_id and the word span by ``start`` and ``length``."""
    sent = docs.sparkSession.sparkContext.broadcast(repeated_counters(docs))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first of equal windows in a batch goes on to the grouping; later ones are sure to be repeats."""
        unpacker = zstandard.ZstdDecompressor()
        maps = [np.frombuffer(unpacker.decompress(row), np.uint8) for row in sent.value]
        for batch in small_batches(batches, size=4 << 20):
            hashes, texts, starts = windows(batch)
            for row, held in enumerate(maps):
                place = _counters(hashes, row)
                chosen = (held[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                hashes, texts, starts = hashes[chosen], texts[chosen], starts[chosen]
            ids = batch.column(0).to_numpy()[texts]
            order = np.lexsort((starts, ids, hashes))
            hashes, ids, starts = hashes[order], ids[order], starts[order]
            first = np.ones(len(hashes), bool)
            first[1:] = hashes[1:] != hashes[:-1]
            yield _spans(hashes[first], ids[first], starts[first], np.zeros(np.count_nonzero(first)))
            ids, starts = ids[~first], starts[~first]
            order = np.lexsort((starts, ids))
            ids, starts = ids[order], starts[order]
            begins = np.ones(len(ids), bool)
            begins[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)
            closes = np.append(begins[1:], True)[: len(begins)]
            ids, starts, length = ids[begins], starts[begins], starts[closes] + WINDOW - starts[begins]
            # Sure repeats need no partner, so their keys only spread them.
            yield _spans(mix(ids.view(np.uint64) + starts.view(np.uint64)), ids, starts, length)

    found = docs.mapInArrow(candidates, "window long, doc_id long, start int, sure int")
    place = F.struct("doc_id", "start")
    first = F.min(F.when(F.col("sure") == 0, place)).over(Window.partitionBy("window"))
    later = found.withColumn("first", first).filter((F.col("sure") > 0) | (F.col("first") < place))
    return later.select("doc_id", "start", F.greatest("sure", F.lit(WINDOW)).alias("length"))


def _spans(windows: np.ndarray, ids: np.ndarray, starts: np.ndarray, sure: np.ndarray) -> pa.RecordBatch:
    columns = [windows.view(np.int64), ids, starts.astype(np.int32), sure.astype(np.int32)]
    return pa.record_batch([pa.array(column) for column in columns], ["window", "doc_id", "start", "sure"])


def _covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the spans of each document, which come together in order."""
    rest = None
    for batch in batches:
        ids, starts, lengths = (column.to_numpy() for column in batch.columns)
        ends = starts + lengths
        if rest is not None:
            ids, starts, ends = (np.concatenate(pair) for pair in zip(rest, (ids, starts, ends), strict=True))
        if not len(ids):
            continue
        last = int(np.searchsorted(ids, ids[-1]))
        yield _united(ids[:last], starts[:last], ends[:last])
        rest = ids[last:], starts[last:], ends[last:]
    if rest is not None:
        yield _united(*rest)


def _united(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One row per document with the borders of its removed passages: start, end, start, end, ..."""
    docs, first = np.unique(ids, return_index=True)
    # Spans of one document come by start; an offset per document keeps those of others apart.
    shift = np.repeat(np.arange(len(docs), dtype=np.int64) << 32, np.diff(np.append(first, len(ids))))
    reach = np.maximum.accumulate(ends + shift) if len(ids) else ends.astype(np.int64)
    begins = np.ones(len(ids), bool)
    begins[1:] = (starts + shift)[1:] > reach[:-1]
    closes = np.append(begins[1:], True)[: len(begins)]
    borders = np.stack([starts[begins], (reach - shift)[closes]], axis=1).astype(np.int32).ravel()
    offsets = 2 * np.searchsorted(np.flatnonzero(begins), np.append(first, len(ids)))
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(borders))
    return pa.record_batch([pa.array(docs, pa.int64()), lists], ["doc_id", "removed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts, removed, texts = [], [], []
        for text, borders in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            # Without an argument, split() takes the same white space as windows do.
            words = (text or b"").split()
            kept = words
            if borders:
                ends = [0, *borders, len(words)]
                kept = [word for a, b in zip(ends[::2], ends[1::2], strict=True) for word in words[a:b]]
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode())
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text.

    Words are runs of anything but space and \\t to \\r, unchanged.  A word is
    removed if a window over it has words that also start earlier: in a
    document with a smaller ``doc_id`` (a null one is the smallest), or before
    in the same one.  ``kept_text`` joins the other words by one space.  Null,
    empty and short texts lose nothing.  Ids should be unique; of rows that
    share one, each loses what any of them would.  Other columns are ignored.
    """
    docs = keyed_texts(docs)
    later = later_windows(docs).repartition("doc_id").sortWithinPartitions("doc_id", "start")
    removed = later.mapInArrow(_covers, "doc_id long, removed array<int>")
    cut = docs.join(removed, "doc_id", "left").select("doc_id", "text", "removed")
    kept = cut.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", real_id("doc_id"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages: word counts and a digest of what is kept."""
    kept = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
