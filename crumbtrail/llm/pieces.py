"""SentencePiece ids of texts, with the bytes of the source that each piece covers.

A text is normalised here, through the character map compiled into the model
file, and every byte of the result keeps the place it came from.  The library
then splits the normalised text, and its pieces are carried back to the source.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crumbtrail.llm.tables import read
from crumbtrail.llm.words import small_batches

#: Stands for a space in pieces.
SPACE_MARK = "▁".encode()
#: Normalised bytes that the library splits at a time, where pieces end at spaces.
PORTION_BYTES = 1 << 18
_BYTE_PIECE = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
_BPE = sentencepiece_model_pb2.TrainerSpec.BPE

SPAN_SCHEMA = "doc_id long, ids array<int>, starts array<long>, ends array<long>"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class CharacterMap:
    """Replacements of character sequences, compiled into a double-array trie.

    The compiled form is the size of the trie in bytes, the trie's units of 32
    bits, and the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size :]
        # Whether a sequence of the map begins with these two bytes, or is the first of them.
        self.opens = np.zeros((256, 256), bool)
        for first in range(256):
            if node := self._child(self._branches(0, 0), first):
                at, unit = node
                self.opens[first] = [unit >> 8 & 1 or self._child(at, second) is not None for second in range(256)]

    def _branches(self, at: int, index: int) -> int:
        unit = self.units[index]
        return at ^ ((unit >> 10) << ((unit & 1 << 9) >> 6))

    def _child(self, at: int, byte: int) -> tuple[int, int] | None:
        index = at ^ byte
        if index >= len(self.units) or self.units[index] & 0x800000FF != byte:
            return None
        return self._branches(index, index), self.units[index]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """The end and the replacement of the longest sequence of the map that begins at ``start``."""
        at, found = self._branches(0, 0), None
        for place in range(start, len(data)):
            if (node := self._child(at, data[place])) is None:
                break
            at, unit = node
            if unit >> 8 & 1:
                found = place + 1, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        end, value = found
        return end, self.replacements[value : self.replacements.index(b"\0", value)]

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """``data`` with all sequences replaced, and where each byte came from, with the end of ``data`` last."""
        codes = np.frombuffer(data + b"\0", np.uint8)
        out, source, done = [], [], 0
        for start in np.flatnonzero(self.opens[codes[:-1], codes[1:]]).tolist():
            if start >= done and (match := self.longest(data, start)):
                end, replacement = match
                out += [data[done:start], replacement]
                source += [np.arange(done, start), np.full(len(replacement), start)]
                done = end
        out.append(data[done:])
        source.append(np.arange(done, len(data) + 1))
        return b"".join(out), np.concatenate(source)


class PieceEncoder:
    """Encodes texts with a SentencePiece model that writes unknown characters as bytes."""

    def __init__(self, model_file: str):
        self.library = SentencePieceProcessor(model_file=model_file)
        with open(model_file, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError(f"{model_file} does not write unknown characters as bytes")
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.suffix = model.trainer_spec.treat_whitespace_as_suffix
        compiled = self.rules.precompiled_charsmap
        self.map = CharacterMap(compiled) if compiled else None
        self.sizes = np.array([1 if p.type == _BYTE_PIECE else len(p.piece.encode()) for p in model.pieces])
        # Merges on either side of a space then never meet, so a long text can be split in portions.
        mark = SPACE_MARK.decode()
        self.ends_at_spaces = model.trainer_spec.model_type == _BPE and not any(
            mark in p.piece.lstrip(mark) for p in model.pieces
        )
        plain = model.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model's pieces spell it, and the source byte of each of its bytes and of its end."""
        data = text.encode()
        data, source = self.map.apply(data) if self.map else (data, np.arange(len(data) + 1))
        spaces = np.frombuffer(data, np.uint8) == 32
        if self.rules.remove_extra_whitespaces:
            after_space = np.concatenate([[True], spaces[:-1]])[: len(spaces)]
            kept = ~(spaces & after_space)
            if len(words := np.flatnonzero(~spaces)):
                last = words[-1] + 1
                kept[last:] = False
                end = source[last]
            else:
                kept[:] = False
                end = source[-1]
            data = np.frombuffer(data, np.uint8)[kept].tobytes()
            source, spaces = np.append(source[:-1][kept], end), spaces[kept]
        if not data:
            return data, source
        mark = SPACE_MARK if self.rules.escape_whitespaces else b" "
        if len(mark) > 1:
            source = np.append(np.repeat(source[:-1], np.where(spaces, len(mark), 1)), source[-1])
            data = data.replace(b" ", mark)
        if self.rules.add_dummy_prefix and self.suffix:
            return data + mark, np.append(source, [source[-1]] * len(mark))
        if self.rules.add_dummy_prefix:
            return mark + data, np.append([source[0]] * len(mark), source)
        return data, source

    def _portions(self, data: bytes) -> Iterator[str]:
        start = 0
        while self.ends_at_spaces and len(data) - start > PORTION_BYTES:
            end = data.find(SPACE_MARK, start + PORTION_BYTES)
            while end > 0 and data[end - len(SPACE_MARK) : end] == SPACE_MARK:
                end = data.find(SPACE_MARK, end + len(SPACE_MARK))
            if end < 0:
                break
            yield data[start:end].decode()
            start = end
        yield data[start:].decode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text, and the first byte and the end of the source bytes of each piece."""
        data, source = self.normalised(text)
        ids = np.concatenate([np.array(self.splitter.encode(part), np.int32) for part in self._portions(data)])
        borders = source[np.append(0, np.cumsum(self.sizes[ids]))]
        return ids, borders[:-1], borders[1:]


@cache
def piece_encoder(model_file: str) -> PieceEncoder:
    """The process's encoder for a model file."""
    return PieceEncoder(model_file)


def _spans(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(model_file)
    for batch in small_batches(batches):
        doc_ids, texts = batch.columns
        pieces = [encoder.encode(text or "") for text in texts.to_pylist()]
        ends = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in pieces)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(column)) for column in zip(*pieces, strict=True)]
        yield pa.record_batch([doc_ids, *lists], ["doc_id", "ids", "starts", "ends"])


def encoded_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, its piece ids, and each piece's bytes ``starts[i]:ends[i]`` of the source text.

    Uses ``doc_id`` and ``text`` and ignores other columns.  The ids are those
    of the library, without begin and end ids.  A null or empty text has no
    pieces; a null ``doc_id`` stays null; repeated rows stay.  The mark that
    the model puts before a text covers no bytes.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _spans(batches, model_file), SPAN_SCHEMA)


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Number and checksum of each document's ids, and the checksum of the text that they decode to.

    Rows are those of :func:`encoded_pieces`, whose ids are decoded where they are made.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_encoder(model_file).library
        for batch in _spans(batches, model_file):
            rows = []
            for scalar in batch["ids"]:
                ids = scalar.values.to_pylist()
                written = ",".join(map(str, ids))
                rows.append((len(ids), _sha256(written), _sha256(library.decode(ids) if ids else "")))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _DIGEST_TYPES, strict=True)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, DIGEST_SCHEMA)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR, and decode it again."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(read(spark, tables_dir, "documents"), model_file)


_DIGEST_TYPES = [pa.int64(), pa.string(), pa.string()]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
