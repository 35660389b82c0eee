"""Words of whole Arrow text columns and hashes of word sequences, with numpy.

Texts stay in their UTF-8 buffer: word borders are found on the bytes and a
word's hash reads it eight bytes at a time, so no Python object is made for a
word.  Equal words have equal hashes in every process and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
LONG_WORD = 256
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD6E8FEB86659FD93
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts.

    ``data`` holds the bytes; word ``i`` is ``data[start[i]:end[i]]``; text
    ``d`` has the words ``first[d]`` to ``first[d + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        size = self.end - self.start
        out = size.astype(np.uint64) * _M1
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
        short = size <= LONG_WORD
        left = np.flatnonzero(short)
        at = self.start[left]
        rest = size[left]
        while len(left):
            part = eight[at]
            cut = np.maximum(8 - rest, 0).astype(np.uint64) * np.uint64(8)
            part = (part << cut) >> cut
            h = (out[left] ^ part) * _M2
            out[left] = h ^ (h >> np.uint64(32))
            more = rest > 8
            left, at, rest = left[more], at[more] + 8, rest[more] - 8
        for i in np.flatnonzero(~short):
            word = self.data[self.start[i] : self.end[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(out)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, kind: str = "space", lower: bool = False) -> Words:
    """Words of each text; a null text has none.

    ``kind="space"``: runs of anything but space and \\t to \\r.
    ``kind="alnum"``: runs of ASCII letters, digits and all non-ASCII characters.
    ``lower`` lower-cases A-Z first and nothing else.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = data + (((data - np.uint8(65)) < 26).view(np.uint8) << 5)
    if kind == "space":
        inside = (data != 32) & ((data - np.uint8(9)) >= 5)
    else:
        inside = (data >= 128) | ((data - np.uint8(48)) < 10) | ((data | np.uint8(32)) - np.uint8(97) < 26)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word.

    Runs may span texts; callers keep those that :func:`window_starts` names.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, have, power, width = None, 0, words, 1
    while True:
        if length & width:
            part = power[: len(words) - have - width + 1] if have == 0 else power[have:]
            total = part if total is None else total[: len(part)] * _factor(width) + part[: len(total)]
            have += width
        if have == length:
            return mix(total[:count] + np.uint64(length * int(_M1) % (1 << 64)))
        power = power[:-width] * _factor(width) + power[width:]
        width *= 2


def _factor(width: int) -> np.uint64:
    return np.uint64(pow(_BASE, width, 1 << 64))


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions of the words that start a whole window inside their text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return ranges(first[:-1], counts)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` with ``count[i]`` numbers each, joined."""
    total = int(count.sum())
    before = np.cumsum(count) - count
    return np.arange(total) + np.repeat(start - before, count)


def small_batches(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds ``size`` bytes of text, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
            upto = max(upto, at + 1)
            yield batch.slice(at, upto - at)
            at = upto
