"""Quality of texts by a linear classifier on n-gram indicators.

Each indicator is scaled by its naive Bayes log-count ratio, and a linear
model with hinge loss is fitted on top by dual coordinate descent.  The n-grams
are of words and of word shapes (case, ends, repeats), so that junk made of
unknown words is seen as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.tables import drawn, read
from crumbtrail.llm.words import mix, sequence_hashes, small_batches, split_words, window_starts

FEATURE_BITS = 18
#: Labelled documents that the model is fitted on, about.
SAMPLE_ROWS = 8_000
EPOCHS = 12
#: Documents that score less are rejected.
LEAST_SCORE = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indicator numbers of each text, joined, and the borders between texts."""
    words = split_words(texts)
    count = len(words.start)
    if not count:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    hashes = words.hashes()
    data, size = words.data, words.end - words.start
    first, last, before = data[words.start], data[words.end - 1], data[np.maximum(words.end - 2, words.start)]
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    letter = lambda b: (b >= 128) | ((b | 32) - np.uint8(97) < 26)
    upper = lambda b: b - np.uint8(65) < 26
    shape = (
        np.minimum(size, 15)
        | upper(first).astype(np.int64) << 4
        | letter(first).astype(np.int64) << 5
        | letter(last).astype(np.int64) << 6
        | (letter(before) | upper(before)).astype(np.int64) << 7
        | (upper(last) | upper(before)).astype(np.int64) << 8
        | same.astype(np.int64) << 9
    )
    coarse = mix((shape >> 4).astype(np.uint64) + np.uint64(1))
    found, owner = [], []
    for kind, (symbols, length) in enumerate(((hashes, 1), (hashes, 2), (coarse, 1), (coarse, 2), (coarse, 3), (coarse, 5))):
        starts = window_starts(words.first, length)
        value = sequence_hashes(symbols, length)[starts] + np.uint64(kind)
        found.append((mix(value) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        owner.append(np.repeat(np.arange(len(texts)), np.maximum(np.diff(words.first) - length + 1, 0)))
    joined = np.sort(np.concatenate(owner) << FEATURE_BITS | np.concatenate(found))
    joined = joined[np.concatenate([[True], joined[1:] != joined[:-1]])]
    borders = np.searchsorted(joined, np.arange(len(texts) + 1) << FEATURE_BITS)
    return joined & ((1 << FEATURE_BITS) - 1), borders


@dataclass
class QualityModel:
    """Margin = sum of the weights of a text's indicators over the root of their number, plus ``bias``."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        found, borders = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found], dtype=np.float64)])[borders]
        margin = np.diff(sums) / np.sqrt(np.maximum(np.diff(borders), 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, cost: float = 1.0) -> QualityModel:
    """Fit the model on indicator lists; a fifth of them sets the scale of the scores.

    Without both labels there is nothing to tell apart, and every text scores
    the share of label 1, or 1 without any rows.
    """
    flat = QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, 50.0)
    if len(set(labels.tolist())) < 2:
        flat.shift = -50.0 if len(labels) and not labels[0] else 50.0
        return flat
    order = np.random.default_rng(7).permutation(len(rows))
    tuning, fitting = order[: len(rows) // 5], order[len(rows) // 5 :]
    if len({*labels[fitting].tolist()}) < 2 or len({*labels[tuning].tolist()}) < 2:
        tuning = fitting = order
    counts = np.ones((2, 1 << FEATURE_BITS))
    for i in fitting:
        counts[int(labels[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def values(i: int) -> np.ndarray:
        """Scaled indicators of a row, made when needed: kept, they would take twice the room of the rows."""
        return ratio[rows[i]] / np.sqrt(max(len(rows[i]), 1))

    sign = np.where(labels > 0, 1.0, -1.0)
    limit = np.where(labels > 0, 1.0, (labels[fitting] > 0).sum() / (labels[fitting] == 0).sum()) * cost
    weights, bias, alpha = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(len(rows))
    norm = np.array([value @ value + 1 for value in map(values, range(len(rows)))])
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(fitting):
            value = values(i)
            slack = sign[i] * (weights[rows[i]] @ value + bias) - 1
            new = min(max(alpha[i] - slack / norm[i], 0.0), limit[i])
            if step := (new - alpha[i]) * sign[i]:
                weights[rows[i]] += step * value
                bias += step
                alpha[i] = new
    margins = np.array([weights[rows[i]] @ values(i) + bias for i in tuning])
    slope, shift = _logistic(margins, labels[tuning])
    return QualityModel(weights * ratio, bias, slope, shift)


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by Newton's method."""
    inputs = np.stack([margins, np.ones_like(margins)])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ inputs, -50, 50)))
        slope = inputs @ (chance - labels) + 1e-3 * at
        at = at - np.linalg.solve((inputs * (chance * (1 - chance) + 1e-9)) @ inputs.T + 1e-3 * np.eye(2), slope)
    return float(max(at[0], 1e-3)), float(at[1])


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1).  Null labels and labels
    without a document are left out.  Only indicator numbers come to the
    driver, never texts.
    """
    chosen = drawn(labels.select("doc_id", "quality").filter("quality is not null"), rows)

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, borders = features(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(found.astype(np.int32)))
            yield pa.record_batch([batch.column(1), lists], ["quality", "features"])

    # The chosen labels are about as many at any size of the input, so they can be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    table = texts.mapInArrow(indicators, "quality int, features array<int>").toArrow()
    return fit([np.asarray(x) for x in _lists(table)], table.column("quality").to_numpy())


def _lists(table: pa.Table) -> Iterator[np.ndarray]:
    for chunk in table.column("features").chunks:
        values, borders = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        yield from (values[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and predicted.

    A null text scores like an empty one.  Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = sent.value.scores(batch.column(1))
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= LEAST_SCORE).astype(np.int32))]
            yield pa.record_batch(columns, ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def drop_poor(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with all columns, without rows that score less than ``LEAST_SCORE``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    number = docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(sent.value.scores(batch.column(number)) >= LEAST_SCORE))

    return docs.mapInArrow(judge, docs.schema)


def held_out_fifth(doc_id: Column) -> Column:
    """Whether an id belongs to the fifth that is kept out of fitting."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of them."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.filter(~held_out_fifth(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out_fifth(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
