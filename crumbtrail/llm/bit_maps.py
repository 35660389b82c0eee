"""Sets of places as bit maps of a fixed size, made by tasks and merged by slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB, at any size of the input.
PLACE_BITS = 27
_SLICE_BITS = 15


def bit_map(rows: DataFrame, place: Column) -> bytes:
    """A map of ``2 ** PLACE_BITS`` bits with those set that ``place`` names."""
    size = 1 << (_SLICE_BITS - 3)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        for batch in batches:
            places = np.unique(batch.column(1).to_numpy())
            for number in np.unique(places >> _SLICE_BITS).tolist():
                inside = places[places >> _SLICE_BITS == number] & ((1 << _SLICE_BITS) - 1)
                bits = np.zeros(1 << _SLICE_BITS, np.uint8)
                bits[inside] = 1
                maps[number] = maps.get(number, np.zeros(size, np.uint8)) | np.packbits(bits, bitorder="little")
        if maps:
            columns = [pa.array(list(maps), pa.int64()), pa.array([bits.tobytes() for bits in maps.values()], pa.binary())]
            yield pa.record_batch(columns, ["slice", "bits"])

    merged = bytearray(1 << (PLACE_BITS - 3))
    sliced = rows.select(F.shiftright(place, _SLICE_BITS).alias("slice"), place.alias("place")).repartition("slice")
    for row in sliced.mapInArrow(pack, "slice long, bits binary").collect():
        merged[row.slice * size : (row.slice + 1) * size] = row.bits
    return bytes(merged)


def id_place(doc_id: Column) -> Column:
    """Place of an id in a map."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << PLACE_BITS))


def marked(bits: bytes, places: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is set."""
    held = np.frombuffer(bits, np.uint8)
    return (held[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
