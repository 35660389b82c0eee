"""Language of texts by filters of character n-grams with one bit per language.

Each language has a Bloom filter of the four-byte n-grams that are typical of
it.  The filters are bit-sliced: one table holds, at every position, a bit for
each language, so a few look-ups and an AND give all languages that contain an
n-gram.  Per text, the bits are counted by language, corrected for the share
that a filter answers falsely, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read
from crumbtrail.llm.words import mix, small_batches

UNKNOWN = "und"
#: Labelled texts of each language that the filters are learned from, about.
SAMPLE_ROWS = 3_000
TABLE_BITS = 20
HASHES = 2
#: An n-gram is typical of a language that shows it at this part of the rate
#: of the language that shows it most, and at least so often.
RATE = 0.3
LEAST_COUNT = 3
#: Languages that share a table; more languages get more tables.
TABLE_LANGUAGES = 64


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased texts and the border of each text's part.

    ASCII characters other than letters count as spaces, and a text is taken
    with a space before and after it.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    blank = pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(blank, texts, blank, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    data = np.where((data < 128) & (data - np.uint8(97) >= 26), np.uint8(32), data)
    offsets = offsets - offsets[0]
    data = np.concatenate([data, np.full(4, 32, np.uint8)])
    return np.ndarray((len(data) - 4,), "<u4", buffer=data, strides=(1,)), offsets


_BLANK = 0x20202020


def _places(grams: np.ndarray) -> list[np.ndarray]:
    """Positions of n-grams in the table."""
    h = mix(grams.astype(np.uint64))
    return [((h >> np.uint64(k * 24)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int32) for k in range(HASHES)]


@dataclass
class LanguageFilters:
    """``tables``: a bit for each of ``languages`` at every position, ``TABLE_LANGUAGES`` to a table."""

    languages: list[str]
    tables: list[np.ndarray]

    @classmethod
    def learn(cls, counts: dict[str, dict[int, int]]) -> LanguageFilters:
        """Filters from n-gram counts by language."""
        if not counts:
            return cls([], [])
        languages = sorted(counts)
        grams = np.array(sorted({gram for count in counts.values() for gram in count}), np.uint32)
        seen = np.array([[counts[x].get(gram, 0) for gram in grams.tolist()] for x in languages]).reshape(len(languages), -1)
        rates = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1)
        typical = (seen >= LEAST_COUNT) & (rates >= RATE * rates.max(axis=0, initial=0))
        tables = []
        for first in range(0, len(languages), TABLE_LANGUAGES):
            held = typical[first : first + TABLE_LANGUAGES]
            kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(k).itemsize * 8 >= len(held))
            table = np.zeros(1 << TABLE_BITS, kind)
            for bit, mine in enumerate(held):
                for places in _places(grams[mine]):
                    table[places] |= kind(1 << bit)
            tables.append(table)
        return cls(languages, tables)

    def classify(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        grams, offsets = ngrams(texts)
        first, *others = _places(grams)
        total = np.maximum(np.add.reduceat((grams != _BLANK).astype(np.int64), offsets[:-1]), 1)
        shares = np.empty((len(self.languages), len(texts)))
        for number, table in enumerate(self.tables):
            masks = table[first]
            for places in others:
                masks &= table[places]
            masks[grams == _BLANK] = 0
            for bit, language in enumerate(range(len(self.languages))[number * TABLE_LANGUAGES :][:TABLE_LANGUAGES]):
                one = table.dtype.type(1 << bit)
                false = np.count_nonzero(table & one) / len(table)
                false = min(false**HASHES, 0.99)
                count = np.add.reduceat((masks & one != 0).astype(np.int64), offsets[:-1])
                shares[language] = np.clip((count / total - false) / (1 - false), 0, 1)
        best = shares.argmax(axis=0)
        names = [
            self.languages[b] if any(map(str.isalpha, text or "")) else UNKNOWN
            for b, text in zip(best.tolist(), texts.to_pylist(), strict=True)
        ]
        scores = shares[best, np.arange(len(best))]
        return names, [0.0 if name == UNKNOWN else score for name, score in zip(names, scores.tolist(), strict=True)]


def learn_filters(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Filters from ``text`` and ``lang`` of about ``rows`` rows a language, drawn by a hash of their text.

    Rows without a text or a language are left out.  Counts are made on the
    executors and only n-grams seen ``LEAST_COUNT`` times come to the driver.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    # One row a language, as many as the filters have bits.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("size")))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(rows) / F.col("size") * (1 << 30)
    labelled = labelled.join(sizes, "lang").filter(drawn).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            languages = np.array(batch.column(1).to_pylist(), object)
            for language in set(languages.tolist()):
                grams, _ = ngrams(batch.column(0).filter(pa.array(languages == language)))
                grams, counts = np.unique(grams[grams != _BLANK], return_counts=True)
                yield pa.record_batch(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    found: dict[str, dict[int, int]] = {}
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    for row in counts.filter(F.col("n") >= LEAST_COUNT).collect():
        found.setdefault(row.lang, {})[row.gram] = row.n
    return LanguageFilters.learn(found)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """One row per document: doc_id, lang_pred and score from 0 to 1.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if no language was learned.  Ties go to the first language by name.
    Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if sent.value.languages:
                names, scores = sent.value.classify(batch.column(1))
            else:
                names, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(classify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them.

    Documents whose crc32 of the id leaves 2 by 4 are held out.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = learn_filters(docs.filter(~held_out))
    return identify_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
