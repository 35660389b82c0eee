"""Token ids of documents in compressed files with access to single documents.

A token folder holds three Parquet tables:

* ``segments``: one row per run of consecutive documents (by ascending
  ``doc_id``, or in an order of the caller's), with each document's ids
  compressed on its own by zstandard, the byte offset of each, and the hash of
  the dictionary they need;
* ``parts``: the position of each written part's first id among all ids;
* ``dictionary``: the shared dictionary, trained on serialised id arrays.

A short document is read by its offset and the dictionary, without touching
its neighbours.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crumbtrail.llm.tables import drawn, read
from crumbtrail.llm.words import small_batches
from crumbtrail.session import fresh_folder

END_ID = 0
SEGMENT_IDS = 1 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 4_000
#: Words and word parts whose ids a worker remembers.
KNOWN_WORDS = 1 << 19
# White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = re.compile(f"[{_SPACE}] | \n")
# A line break that is not the last white space before a word.
_BREAKS = re.compile(f"\n(?:[{_SPACE}]|\\Z)")
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LATIN = re.compile("[\0-\u024f]*")
#: The split pattern of byte-level tokenizers, for texts of Latin characters.
_NUMBER = r"\d\xb2\xb3\xb9\xbc-\xbe"
_PART = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_{_NUMBER}]+| ?[{_NUMBER}]+| ?(?:[^\w{_SPACE}]|_)+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

SEGMENT_SCHEMA = (
    "part int, first_in_part long, dictionary_hash string, id_bytes int, doc_ids array<long>, "
    "n_tokens array<long>, offsets array<long>, frames binary"
)


class _Known(dict):
    """Remembers ``KNOWN_WORDS`` results of a function, then starts again."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[key] = value
        return value


def _byte_characters() -> dict[int, str]:
    """The characters that byte-level vocabularies write bytes as: printable ones stay, others follow 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, word by word.

    Such a tokenizer ends a token wherever white space follows another
    character, so the ids of a text are those of its words, each with the
    space or line break before it, and a word seen before needs no second
    encoding.  Texts that hold an added token, such as an end marker, are
    encoded whole, as the library finds those before it splits words.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.characters = _byte_characters()
        self.parts = _Known(self._encode_part)
        self.words = _Known(self._encode_word)

    def _encode_part(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            written = part.replace(" ", self.characters[32])
        else:
            written = part.encode().decode("latin-1").translate(self.characters)
        tokens = self.model.tokenize(written)
        return array(self.dtype.char, [token.id for token in tokens]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        piece = word if word.startswith("\n") else " " + word
        if not (piece.isascii() or _LATIN.fullmatch(piece)):
            return self._encode_piece(piece)
        parts = [piece] if word.isalpha() else _PART.findall(piece)
        if len(parts) == 1:
            return self._encode_part(piece)
        # A part after a space is a word itself, remembered once for both uses.
        return b"".join([self.words[part[1:]] if part[0] == " " else self.parts[part] for part in parts])

    def _encode_piece(self, piece: str) -> bytes:
        if _LATIN.fullmatch(piece):
            return b"".join([self.parts[part] for part in _PART.findall(piece)])
        return self._encode_whole(piece)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def forget(self) -> None:
        """Free what is remembered; the worker's next task may be of another kind."""
        self.words.clear()
        self.parts.clear()

    def encode(self, text: str) -> bytes:
        """Serialised ids of a text."""
        for token in self.added:
            if token in text:
                return self._encode_whole(text)
        if _SPACES.search(text):
            return b"".join([self._encode_piece(piece) for piece in _PIECE.findall(text)])
        if not _BREAKS.search(text):
            text = text.replace("\n", " \n")
        first, *words = text.split(" ")
        return self._encode_piece(first) + b"".join(map(self.words.__getitem__, words))


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, which takes longer to load than many texts to encode."""
    return TextEncoder(tokenizer_file)


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary from the ids of the short ones among about ``SAMPLE_DOCUMENTS`` documents.

    Long documents compress well by themselves, so only texts of at most
    ``SAMPLE_CHARACTERS`` are used.  With too few of them to train on, the
    dictionary is empty and documents are compressed without one.
    """
    texts = drawn(docs, SAMPLE_DOCUMENTS).select("text").filter(F.length("text").between(1, SAMPLE_CHARACTERS)).collect()
    encoder = TextEncoder(tokenizer_file)
    samples = [encoder.encode(row.text) for row in texts]
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES or len(samples) < 100:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, order: Column | None = None) -> None:
    """Write the ids of every text, each followed by id 0, in ascending ``doc_id`` order or by ``order``.

    Uses ``doc_id`` and ``text`` and ignores columns that ``order`` does not
    name.  A null or empty text is the end id alone; a null ``doc_id`` comes
    first; rows that share a ``doc_id`` are all kept, ordered by text.  No rows
    give empty tables.
    """
    spark = docs.sparkSession
    keys = ["doc_id", "text"] if order is None else ["turn"]
    docs = docs.select("doc_id", "text", *([] if order is None else [order.alias("turn")]))
    dictionary = train_dictionary(docs, tokenizer_file)
    digest = hashlib.sha256(dictionary).hexdigest() if dictionary else ""
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, content binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        packer = _compressor(dictionary)
        end = np.array([END_ID], encoder.dtype).tobytes()
        width = encoder.dtype.itemsize
        part = TaskContext.get().partitionId()
        written, held, ids, counts, frames = 0, 0, [], [], []

        def segment() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = [part, written, digest, width, ids, counts, offsets, b"".join(frames)]
            return pa.record_batch([pa.array([x], t) for x, t in zip(row, _SEGMENT_TYPES, strict=True)], _SEGMENT_NAMES)

        for batch in small_batches(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                code = encoder.encode(text or "")
                ids.append(doc_id)
                counts.append(len(code) // width + 1)
                frames.append(packer.compress(code + end))
                held += counts[-1]
                if held >= SEGMENT_IDS:
                    yield segment()
                    written += held
                    held, ids, counts, frames = 0, [], [], []
        if ids:
            yield segment()
        encoder.forget()

    ordered = docs.repartitionByRange(keys[0]).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "none").parquet(f"{path}/segments")
    sizes = (
        spark.read.schema(SEGMENT_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("part_tokens"))
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """One row per written document: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.  With ``doc_ids``, only those
    documents are decompressed, from the segments that hold them.
    """
    content = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    wanted = None if doc_ids is None else set(doc_ids)
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    if wanted is not None:
        segments = segments.filter(F.arrays_overlap("doc_ids", F.array(*[F.lit(x).cast("long") for x in wanted])))
    digest = hashlib.sha256(content).hexdigest() if content else ""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = _decompressor(content)
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                if row["dictionary_hash"].as_py() != digest:
                    raise ValueError("a segment needs another dictionary than the one in its folder")
                counts, offsets = row["n_tokens"].as_py(), row["offsets"].as_py()
                frames = memoryview(row["frames"].as_buffer())
                start = row["part_start"].as_py() + row["first_in_part"].as_py()
                kind = np.dtype(f"<u{row['id_bytes'].as_py()}")
                out: list[tuple] = []
                for k, doc_id in enumerate(row["doc_ids"].as_py()):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(unpacker.decompress(frames[offsets[k] : offsets[k + 1]]), kind)
                        out.append((doc_id, start, counts[k], ids.astype("<u4").tobytes()))
                    start += counts[k]
                if out:
                    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _DOCUMENT_TYPES, strict=True)]
                    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return segments.join(spark.read.parquet(f"{path}/parts"), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    written = encoded(spark, read(spark, tables_dir, "documents"))
    return written.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded(spark: SparkSession, docs: DataFrame, order: Column | None = None) -> DataFrame:
    """``docs`` after a round trip through token files in the shared folder.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = fresh_folder(spark, "tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order)
    return read_token_files(spark, path)


_SEGMENT_NAMES = [field.split()[0] for field in SEGMENT_SCHEMA.split(", ")]
_LONGS = pa.list_(pa.int64())
_SEGMENT_TYPES = [pa.int32(), pa.int64(), pa.string(), pa.int32(), _LONGS, _LONGS, _LONGS, pa.binary()]
_DOCUMENT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
