from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, window long, registers string"


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: prose of a small vocabulary with exact copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéßnrst") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    passage = prose(60)
    texts: list[str | None] = [" ".join(prose(draw.randint(1, 150))) for _ in range(60)]
    texts += [texts[3].upper(), texts[3], texts[5], texts[5]]
    for _ in range(8):
        near = texts[7].split()
        near[draw.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
        texts.append(" ".join([*prose(15), *passage, *prose(15)]))
    texts += [None, "", "  \t\n ", "one", "two words", "12345", "a\x1cb c  d\r\ne", "x" * 3000, " ".join(["again"] * 200)]
    texts.append(" ".join(prose(6000)))
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with the other columns of documents and two whose names operators use themselves."""
    full = [(i, text, "en", None if n % 9 == 0 else f"s{n % 3 * n % 4}", 0, 1, "x") for n, (i, text) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
