"""Piece ids and source spans against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from crumbtrail.llm import pieces

TEXTS = [
    "", "  ", " a  b ", "▁x ▁", "é中😀\x00x\n\n", "<s> </s>", "ＡＢＣ  ① ﬁ が é ", "Àbc　　x", "​﻿q",
    "x" * 5000, "a b " * 3000, "①" * 3, " ① ", "½ \t ½", "it's  1,000.5\r\n",
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def compare(encoder: pieces.PieceEncoder, texts: list[str]) -> None:
    """Ids are the library's; so are the spans of pieces, but bytes of unknown characters keep their own."""
    for text in texts:
        expected = encoder.library.encode(text, return_type="proto").pieces
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == [piece.id for piece in expected]
        for piece, start, end in zip(expected, starts, ends, strict=True):
            if encoder.sizes[piece.id] > 1:
                assert (start, end) == (piece.begin, piece.end)


def test_encoding_equals_the_library(model_file, rows, monkeypatch):
    encoder = pieces.PieceEncoder(model_file)
    compare(encoder, TEXTS + [text for _, text in rows if text])
    monkeypatch.setattr(pieces, "PORTION_BYTES", 50)
    compare(encoder, TEXTS)


@pytest.mark.parametrize("prefix", [True, False])
@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("suffix", [True, False])
def test_encoding_through_a_character_map(model_file, tmp_path, prefix, squeeze, suffix):
    with open(model_file, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    compiled = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = sentencepiece_model_pb2.ModelProto.FromString(compiled).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = prefix, squeeze
    model.trainer_spec.treat_whitespace_as_suffix = suffix
    (tmp_path / "mapped.model").write_bytes(model.SerializeToString())
    compare(pieces.PieceEncoder(str(tmp_path / "mapped.model")), TEXTS)


def test_documents(docs, no_docs, rows, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    spans = {row.doc_id: row for row in pieces.encoded_pieces(docs, model_file).collect()}
    digests = {row.doc_id: row for row in pieces.piece_digests(docs, model_file).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "")
        assert spans[doc_id].ids == ids
        covered = b"".join((text or "").encode()[a:b] for a, b in zip(spans[doc_id].starts, spans[doc_id].ends))
        assert covered.decode() == (text or "")
        row = digests[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((library.decode(ids) if ids else "").encode()).hexdigest()
    assert len(spans) == len(digests) == len(rows)
    assert pieces.piece_digests(no_docs, model_file).count() == 0
