"""Hard negatives and vector codes against brute force on small made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from crumbtrail.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, score long, sums string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties, broken and empty ones."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8))
    vectors = [centres[i % 4] + draw.normal(scale=0.7, size=8) for i in range(700)]
    vectors[10:90] = [vectors[10]] * 80
    found = [(i * 3, i % 5, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    found[100:104] = [(300, 1, None), (303, 1, [math.nan] * 8), (306, 1, [None, *[0.5] * 7]), (309, 2, [math.inf] * 8)]
    found[200] = (600, None, found[200][2])
    found[201] = (603, 3, [0.0] * 8)
    return [*found, (5000, 1, []), (5050, 7, [0.25] * 8), (5003, 1, [1.0, 2.0])]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_vectors(spark):
    return spark.createDataFrame([], SCHEMA)


def whole(row: tuple) -> bool:
    return row[2] is not None and len(row[2]) == 8 and all(x is not None and math.isfinite(x) for x in row[2])


def brute_negatives(rows: list[tuple], every: int) -> set[tuple]:
    numbers = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in filter(whole, rows) if label is not None}
    result = set()
    for anchor in (i for i in numbers if i % every == 0):
        label, vector = numbers[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in numbers.items() if i != anchor)
        positives = [(-s, i) for s, i in ranked if numbers[i][0] == label][:5]
        for score, positive in positives:
            inside = [(-s, i) for s, i in ranked if numbers[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            result |= {(anchor, positive, n + 1, i, score, s) for n, (s, i) in enumerate(inside[:3])}
    return result


def test_hard_negatives(vectors, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    found = hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 10 = 0")).collect()
    assert {tuple(row) for row in found} == brute_negatives(rows, 10)
    assert len(found) == len(set(found)) > 500


def test_negatives_of_very_large_components(spark):
    big = [(i, i % 2, [60000.0 - i, 1.0 * i]) for i in range(40)]
    table = spark.createDataFrame(big, "vec_id long, label int, embedding array<float>")
    low = spark.createDataFrame([(50 + i, 1, [40000.0 + i, 0.0]) for i in range(4)], table.schema)
    found = hard_negatives.hard_negatives(table.union(low), table.filter("vec_id = 0")).collect()
    assert [(row.rank, row.negative_id) for row in found if row.positive_id == 2] == [(1, 53), (2, 52), (3, 51)]


def test_rows_that_share_an_id_each_count(spark):
    rows = [(0, 0, [1.0, 0.0]), (0, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (2, 1, [0.75, 0.0]), (2, 1, [0.75, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = hard_negatives.hard_negatives(table, table.filter("vec_id = 0")).collect()
    assert sorted(tuple(row)[:4] for row in found) == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_no_vectors_have_no_negatives(vectors, no_vectors):
    assert hard_negatives.hard_negatives(no_vectors, no_vectors).count() == 0
    assert hard_negatives.hard_negatives(vectors, no_vectors).count() == 0


def brute_codes(rows: list[tuple]) -> tuple[dict, list]:
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v in filter(whole, rows) if label is not None)
    kept += [(i, label, [math.floor(1024 * x) for x in v]) for i, label, v in filter(whole, rows) if label is None]
    kept.sort(key=lambda row: row[0])
    books = [[v[2 * p : 2 * p + 2] for _, _, v in kept[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for _, _, v in kept:
                groups.setdefault(nearest(v[2 * p : 2 * p + 2], book)[1], []).append(v[2 * p : 2 * p + 2])
            for k, members in groups.items():
                book[k] = [sum(column) // len(members) for column in zip(*members)]
    final = {i: [nearest(v[2 * p : 2 * p + 2], books[p]) for p in range(4)] for i, _, v in kept}
    return final, books


def test_vector_codes(vectors, rows, tmp_path):
    final, books = brute_codes(rows)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(vectors.sparkSession, str(tmp_path)).collect()
    labels = {i: label for i, label, _ in rows}
    errors = {i: sum(d for d, _ in parts) for i, parts in final.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {row.vec_id for row in found} == set(final) and len(found) == len(final)
    for row in found:
        assert row.code == "".join(f"{k:02x}" for _, k in final[row.vec_id])
        assert row.error == errors[row.vec_id]
        assert row.label_error == sum(e for i, e in errors.items() if labels[i] == labels[row.vec_id])
        assert row.codebooks_sha256 == digest


def test_few_and_no_vectors_have_codes(spark, no_vectors):
    few = spark.createDataFrame([(1, None, [0.5] * 4), (1, None, [0.5] * 4), (None, 2, [0.25] * 4)], "vec_id long, label int, embedding array<float>")
    codes, books = vector_codes.encode_vectors(few)
    # The first entry moves to the mean of all three, which brings the second nearer to its own vectors.
    assert {tuple(row.codes) for row in codes.collect()} == {(1, 1, 1, 1), (0, 0, 0, 0)} and books.shape == (4, 2, 1)
    codes, books = vector_codes.encode_vectors(no_vectors)
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, 1, [1.0] * 6)], few.schema))
