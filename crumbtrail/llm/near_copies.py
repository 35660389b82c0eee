"""Near copies of documents by compressed MinHash registers and exact sets.

A document is the set of its five-word shingles.  For each of 128 hash
functions, a register keeps the smallest value of the set in 16 bits: the
number of leading zeros and ten bits of mantissa.  Documents that agree on the
four registers of a band are candidates; an estimate corrected for register
collisions discards poor ones, and the rest are confirmed on their full sets.

Equal sets count as one.  In each group of candidates, every set is first
compared with one centre, so a large group of near copies costs one comparison
each.  What this leaves apart is compared set by set, in blocks of bounded
size, but never within a group that is already linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.bit_maps import bit_map, id_place, marked
from crumbtrail.llm.components import connected
from crumbtrail.llm.tables import keyed_texts, read, real_id, staged
from crumbtrail.llm.words import sequence_hashes, small_batches, split_words

SHINGLE = 5
#: Documents are linked when 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
REGISTERS = 128
BAND_REGISTERS = 4
_MANTISSA = 10
#: Chance that registers of different values agree.
_COLLISION = 0.3 / (1 << _MANTISSA)
#: Estimates below this belong to similarities under 0.75, five deviations off.
LEAST_ESTIMATE = 0.55
#: Shingles of a block of sets that are compared together.
BLOCK_SHINGLES = 1_000_000
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ordered distinct shingle hashes of each text, joined, and the borders between texts."""
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    hashes = words.hashes()
    shingles = sequence_hashes(hashes, SHINGLE)
    sets = []
    for first, count in zip(words.first[:-1].tolist(), counts.tolist(), strict=True):
        if count >= SHINGLE:
            found = np.sort(shingles[first : first + count - SHINGLE + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            sets.append(sequence_hashes(hashes[first : first + count], count) if count else hashes[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def registers(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Registers of each set, one row a set; rows of empty sets are zero."""
    filled = np.flatnonzero(np.diff(borders))
    out = np.zeros((len(borders) - 1, REGISTERS), "<u2")
    if not len(filled):
        return out
    for number in range(REGISTERS):
        least = np.minimum.reduceat((sets ^ _SHIFTS[number]) * _FACTORS[number], borders[filled])
        size = np.frexp(least.astype(np.float64))[1]
        zeros = np.minimum(64 - size, 63)
        mantissa = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - _MANTISSA)
        out[filled, number] = zeros.astype(np.uint64) << np.uint64(_MANTISSA) | mantissa
    return out


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of sets from their registers, corrected for collisions."""
    agree = (one == other).mean(axis=-1)
    return (agree - _COLLISION) / (1 - _COLLISION)


def similar(common: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``one`` and ``other`` with ``common`` elements are linked."""
    return 100 * common >= LEAST_PERCENT * (one + other - common)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets, borders = shingle_sets(batch.column(1))
        bands = registers(sets, borders).view("<i8")
        width = bands.shape[1]
        keys = [
            hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() for a, b in zip(borders[:-1], borders[1:], strict=True)
        ]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * width), pa.array(bands.ravel()))
        columns = [batch.column(0), pa.array(np.diff(borders)), pa.array(keys, pa.binary()), lists]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "bands"])


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full sets and registers of the documents that ``ids`` names, and of few others."""
    sent = docs.sparkSession.sparkContext.broadcast(bit_map(ids, id_place(F.col("id"))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(marked(sent.value, batch.column(2).to_numpy())))
            if not batch.num_rows:
                continue
            sets, borders = shingle_sets(batch.column(1))
            found = registers(sets, borders)
            contents = [sets[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
            columns = [pa.array(contents, pa.binary()), pa.array([row.tobytes() for row in found], pa.binary())]
            yield pa.record_batch([batch.column(0), *columns], ["id", "shingles", "registers"])

    placed = docs.select("doc_id", "text", id_place(F.col("doc_id")).alias("place"))
    return staged(placed.mapInArrow(build, "id long, shingles binary, registers binary"), "sets")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        column = {name: batch.column(name).to_pylist() for name in batch.schema.names if name not in ("a", "b")}
        kept = []
        for row in range(batch.num_rows):
            one, other = (np.frombuffer(column[f"registers_{x}"][row], "<u2") for x in "ab")
            if estimate(one, other) >= LEAST_ESTIMATE:
                one, other = (np.frombuffer(column[f"shingles_{x}"][row], np.uint64) for x in "ab")
                common = len(np.intersect1d(one, other, assume_unique=True))
                if similar(common, len(one), len(other)):
                    kept.append(row)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of different groups in each cell, whose rows come together."""
    at, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[0] != at:
                yield _link_cell(rows)
                at, rows = row[0], []
            rows.append(row[1:])
    yield _link_cell(rows)


def _link_cell(rows: list[tuple]) -> pa.RecordBatch:
    """A spanning set of links of a cell's rows: id, group, shingles and registers."""
    links: list[tuple[int, int]] = []
    if rows:
        ids = np.array([row[0] for row in rows])
        groups = np.unique([row[1] for row in rows], return_inverse=True)[1]
        sets = [np.frombuffer(row[2], np.uint64) for row in rows]
        signs = np.stack([np.frombuffer(row[3], "<u2") for row in rows])
        sizes = np.array([len(one) for one in sets])
        for i in range(1, len(rows)):
            others = np.flatnonzero(groups[:i] != groups[i])
            others = others[estimate(signs[others], signs[i]) >= LEAST_ESTIMATE]
            for j in others.tolist():
                if groups[j] != groups[i]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if similar(common, sizes[i], sizes[j]):
                        links.append((int(ids[i]), int(ids[j])))
                        groups[groups == groups[i]] = groups[j]
    return pa.record_batch(
        [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"]
    )


def _remaining_links(entries: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different ``groups`` of sets that share a band.

    Sets that share bands are gathered in clusters; a cluster's sets are dealt
    into blocks by size, and every pair of blocks is one cell of work.  Blocks
    of one large group are not compared with each other.
    """
    entries = entries.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    open_bands = entries.groupBy("band", "value").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    open_bands = open_bands.filter("least != most").select("band", "value")
    entries = staged(entries.join(open_bands, ["band", "value"]).select("id", "centre", "group"), "open")
    clusters = connected(entries.select(F.col("id").alias("a"), F.col("centre").alias("b")))
    clusters = clusters.withColumnRenamed("component", "cluster")
    members = entries.select("id", "group").distinct().join(clusters, F.col("id") == F.col("node")).select("id", "group", "cluster")
    members = staged(members.join(sets, "id").withColumn("size", F.octet_length("shingles") / 8), "members")
    whole = members.groupBy("cluster", "group").agg(F.sum("size").alias("group_size")).filter(F.col("group_size") > BLOCK_SHINGLES)
    members = members.join(whole, ["cluster", "group"], "left").withColumn("of", F.when(F.col("group_size").isNotNull(), F.col("group")))
    parts = members.groupBy("cluster", "of").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    parts = staged(parts, "parts")
    blocks = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("cluster", "of", "part")
    blocks = blocks.withColumn("block", F.struct(F.coalesce("of", F.lit(-1)).alias("of"), "part"))
    first, second = blocks.alias("x"), blocks.alias("y")
    # Blocks are few: one for BLOCK_SHINGLES shingles of a cluster.
    cells = first.join(second, (F.col("x.cluster") == F.col("y.cluster")) & (F.col("x.block") <= F.col("y.block")))
    cells = cells.filter("x.of is null or y.of is null or x.of != y.of")
    cells = cells.select(
        F.col("x.cluster").alias("cluster"),
        F.explode(F.array_distinct(F.array("x.block", "y.block"))).alias("block"),
        F.xxhash64("x.cluster", "x.block", "y.block").alias("cell"),
    )
    members = members.join(parts.withColumnRenamed("of", "whole"), (members["cluster"] == parts["cluster"]) & F.col("of").eqNullSafe(F.col("whole"))).select(
        members["cluster"],
        F.struct(F.coalesce("of", F.lit(-1)).alias("of"), F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")).alias("block"),
        "id", "group", "shingles", "registers",
    )
    work = members.join(cells, ["cluster", "block"]).select("cell", "id", "group", "shingles", "registers")
    return work.repartition("cell").sortWithinPartitions("cell").mapInArrow(_block_links, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Words are runs of anything but space and \\t to \\r, with A-Z lower-cased;
    a text of fewer than five words is one shingle, and a null or blank one has
    none and is linked with nothing.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, and the document with that id stays.  Rows
    that share a ``doc_id`` share its component.  A null id is a document of
    its own, with a null component unless it is linked.  Other columns are
    ignored; no rows give no rows.
    """
    docs = keyed_texts(docs)
    summaries = staged(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sets")
    same = summaries.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    members = staged(summaries.drop("bands").join(same, "set_key", "left").select("doc_id", "n_shingles", "id"), "members")
    bands = (
        summaries.filter("n_shingles > 0")
        .join(members.filter("doc_id = id").select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi")
        .select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "value"))
    )
    shared = bands.groupBy("band", "value").agg(F.min("id").alias("centre"), F.max("id").alias("last")).filter("centre != last")
    entries = staged(bands.join(shared.drop("last"), ["band", "value"]), "entries")
    sets = _full_sets(docs, entries.select("id"))
    one, other = (sets.select(*[F.col(name).alias(f"{name}_{x}") for name in sets.columns]) for x in "ab")
    pairs = entries.filter("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(one, F.col("a") == F.col("id_a")).join(other, F.col("b") == F.col("id_b")).drop("id_a", "id_b")
    links = staged(pairs.mapInArrow(_confirm, "a long, b long"), "links")
    groups = connected(links)
    more = staged(_remaining_links(entries, groups, sets), "links")
    groups = connected(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    found = members.join(groups, F.col("id") == F.col("node"), "left")
    found = found.withColumn("component_id", F.coalesce("component", "id", "doc_id"))
    return found.select(
        real_id("doc_id"), "n_shingles", real_id("component_id"), (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, without all but one document of each linked group.

    Rows that share the ``doc_id`` that stays are all kept.
    """
    dropped = near_copies(docs).filter("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(read(spark, tables_dir, "documents"))
