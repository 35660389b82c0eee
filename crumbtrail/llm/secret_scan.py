"""Credentials in texts: known forms, and random strings by token efficiency.

A subword vocabulary spends few tokens on words and many on random strings.
Runs of key-like characters that get fewer characters per token than prose
does are reported as ``random``, unless they are digests or identifiers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read
from crumbtrail.llm.words import small_batches

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY_LIKE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_SEPARATORS = re.compile(r"[+/_=-]+")
#: Digests have one of the usual lengths in hexadecimal digits; identifiers are
#: UUIDs and plain numbers.
_DIGEST = re.compile(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}")
_IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}|[0-9_+/=-]+")
#: The split pattern that the vocabulary was made with.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS_PER_TOKEN = 1.9

SPAN_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=2)
def load_vocabulary(ranks_file: str) -> tiktoken.Encoding:
    """A vocabulary from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, vocabulary: tiktoken.Encoding, ratio: float = CHARACTERS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    at = reach = 0
    for m in _KEY_LIKE.finditer(text):
        start, end = m.span()
        # Both lists are in order, so each known span is passed once.
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if reach > start or _DIGEST.fullmatch(m[0]) or _IDENTIFIER.fullmatch(m[0]):
            continue
        # Without digits it may be a path or a constant, whose parts are read as words.
        run = m[0] if _DIGIT.search(m[0]) else _SEPARATORS.sub(" ", m[0])
        if len(run) < ratio * len(vocabulary.encode_ordinary(run)):
            found.append(("random", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame, ranks_file: str, ratio: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """One row per document: doc_id and the spans of its secrets, in order.

    Null and empty texts have none.  Spans of different kinds may overlap, but
    a ``random`` one never overlaps another.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_file)
        for batch in small_batches(batches):
            spans = [
                [dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_secrets(text or "", vocabulary, ratio)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, SPAN_SCHEMA)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, all spans, and a digest of the known forms.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    found = scan_secrets(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("random"),
    )
