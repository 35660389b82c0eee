"""Benchmark passages in training documents.

Windows of 13 normalised words of every benchmark item form a hash set that is
broadcast; each document's word windows are looked up in it, and hits are
verified word by word.  A benchmark beyond ``BLOCK_BYTES`` is taken in blocks,
one after the other, so what is broadcast at a time stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read, staged
from crumbtrail.llm.words import Words, sequence_hashes, small_batches, split_words, window_starts

WINDOW = 13
#: Benchmark text of a block; its windows take about four times as much in every task.
BLOCK_BYTES = 16 << 20
#: A document is contaminated when benchmark windows cover one word in 20.
SHARE = 20
#: Verified windows that a worker remembers.
KNOWN_WINDOWS = 1 << 16
_FILTER_BITS = 20
FOUND_TYPE = "struct<n_words: bigint, hits: array<struct<start: int, end: int>>, items: array<string>>"
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


class WindowSet:
    """Word windows of benchmark items, by length and hash.

    Windows are kept as places in one buffer of all texts, so a set takes some
    thirty bytes a word besides the texts.
    """

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids = [None if item is None else str(item) for item, _ in items]
        words = split_words(pa.array([text for _, text in items], pa.large_string()), "alnum", lower=True)
        counts = np.diff(words.first)
        hashes = words.hashes()
        self.words = Words(words.data, words.start.astype(np.int32), words.end.astype(np.int32), words.first)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.known: dict[tuple[bytes, ...], frozenset[str] | None] = {}
        for length in sorted({int(min(count, WINDOW)) for count in counts} - {0}):
            mine = counts >= WINDOW if length == WINDOW else counts == length
            starts = window_starts(words.first, length)
            starts = starts[mine[np.searchsorted(words.first, starts, "right") - 1]].astype(np.int32)
            found = sequence_hashes(hashes, length)[starts]
            order = np.argsort(found, kind="stable")
            quick = np.zeros(1 << _FILTER_BITS, bool)
            quick[found >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[length] = quick, found[order], starts[order]

    def hits(self, words: Words) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(first word, length, item ids) of every verified window."""
        hashes = words.hashes()
        for length, (quick, values, places) in self.by_length.items():
            found = sequence_hashes(hashes, length)
            starts = np.flatnonzero(quick[found >> np.uint64(64 - _FILTER_BITS)])
            least = np.searchsorted(values, found[starts])
            same = values[np.minimum(least, len(values) - 1)] == found[starts]
            starts, least = starts[same], least[same]
            most = np.searchsorted(values, found[starts], "right")
            ends = words.first[np.searchsorted(words.first, starts, "right")]
            inside = starts + length <= ends
            for at, a, b in zip(starts[inside].tolist(), least[inside].tolist(), most[inside].tolist(), strict=True):
                items = self._items(_window_words(words, at, length), places[a:b])
                if items is not None:
                    yield at, length, items

    def _items(self, window: tuple[bytes, ...], places: np.ndarray) -> frozenset[str] | None:
        """Ids of the items that hold ``window`` at one of ``places``; None if it is at none of them."""
        if window not in self.known:
            if len(self.known) >= KNOWN_WINDOWS:
                self.known.clear()
            held = [at for at in places.tolist() if _window_words(self.words, at, len(window)) == window]
            owners = np.unique(np.searchsorted(self.words.first, held, "right") - 1).tolist()
            ids = frozenset(self.ids[owner] for owner in owners if self.ids[owner] is not None)
            self.known[window] = ids if held else None
        return self.known[window]


def _window_words(words: Words, at: int, length: int) -> tuple[bytes, ...]:
    return tuple(words.data[words.start[i] : words.end[i]].tobytes() for i in range(at, at + length))


def benchmark_blocks(benchmark: DataFrame) -> Iterator[WindowSet]:
    """The benchmark's windows in blocks of about ``BLOCK_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        mine = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield WindowSet([(row.item_id, row.text) for row in mine.select("item_id", "text").toLocalIterator()])


def _adding(sent: Broadcast, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits of one block to the last column, which holds those of earlier blocks."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column(text), "alnum", lower=True)
            earlier = [found or {"hits": [], "items": []} for found in batch.column(batch.num_columns - 1).to_pylist()]
            items = [set(found["items"]) for found in earlier]
            first = words.first.tolist()
            hits = [(first[doc] + hit["start"], hit["end"] - hit["start"], frozenset())
                    for doc, found in enumerate(earlier) for hit in found["hits"]]
            hits.extend(sent.value.hits(words))
            spans: list[list[dict]] = [[] for _ in items]
            for at, length, owners in sorted(hits, key=lambda hit: hit[:2]):
                doc = int(np.searchsorted(words.first, at, "right")) - 1
                items[doc] |= owners
                start = at - first[doc]
                if spans[doc] and start <= spans[doc][-1]["end"]:
                    spans[doc][-1]["end"] = max(spans[doc][-1]["end"], start + length)
                else:
                    spans[doc].append({"start": start, "end": start + length})
            found = [
                {"n_words": count, "hits": covered, "items": sorted(owners)}
                for count, covered, owners in zip(np.diff(words.first).tolist(), spans, items, strict=True)
            ]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, _FOUND)], batch.schema.names)

    return scan


def find_hits(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``docs`` with a last column ``name``: its words, the spans that benchmark windows cover, and their item ids.

    Each row carries its own hits from block to block, so rows need no key.
    """
    text = docs.columns.index("text")
    found = docs.withColumn(name, F.lit(None).cast(FOUND_TYPE))
    sent = None
    for windows in benchmark_blocks(benchmark):
        if sent is not None:
            found = staged(found, "hits")
            sent.unpersist()
        sent = docs.sparkSession.sparkContext.broadcast(windows)
        found = found.mapInArrow(_adding(sent, text), found.schema)
    return found


def _n_hit(name: str) -> Column:
    return F.aggregate(F.col(name)["hits"], F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items and contaminated.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z lower-cased.  An item with fewer than 13 words is one window.  A
    word inside a window of any item is hit; ``items`` lists the ids of items
    with such windows, sorted as strings.  Null and empty texts have no words
    and are clean.  Documents that share a ``doc_id`` are judged one by one.
    """
    found = find_hits(docs.select("doc_id", "text"), benchmark, "found")
    return found.select("doc_id", "found.n_words", _n_hit("found").alias("n_hit"), "found.items").withColumn(
        "contaminated", F.expr(f"n_hit > 0 and {SHARE} * n_hit >= n_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without contaminated documents.

    Documents below the limit stay as they are.  Rows are judged by their own
    text, so equal or null ids do no harm.
    """
    name = "found"
    while name in map(str.lower, docs.columns):
        name += "_"
    found = find_hits(docs, benchmark, name)
    n_hit = _n_hit(name)
    return found.filter((n_hit == 0) | (SHARE * n_hit < F.col(name)["n_words"])).drop(name)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
