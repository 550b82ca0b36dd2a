"""Piece counts against the tokenizer itself, on texts made up for the test."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from eventlane.llm import token_counts


def made_up_texts():
    draw = random.Random(8)
    letters = "aaabbc ▁é😀\n\t\0" + "the international"
    return [None, "", " ", "<s> </s> <0x0A> <unk>", "a" * 5000, "▁" * 40 + "a", *("".join(draw.choices(letters, k=draw.randint(1, 200))) for _ in range(400))]


def unigram_model():
    """A small vocabulary with ties between paths."""
    spec = sentencepiece_model_pb2.ModelProto()
    kinds = spec.SentencePiece
    add = lambda piece, score, kind: spec.pieces.add(piece=piece, score=score, type=kind)
    add("<unk>", 0, kinds.UNKNOWN), add("<s>", 0, kinds.CONTROL), add("</s>", 0, kinds.CONTROL)
    for byte in range(256):
        add(f"<0x{byte:02X}>", 0, kinds.BYTE)
    for piece, score in {"▁": -3, "a": -2, "b": -2, "c": -4, "t": -3, "h": -3, "e": -3, "é": -5, "ab": -4, "aa": -4, "ba": -3.5, "aab": -6, "▁a": -4, "the": -5, "▁the": -8, "▁▁": -6}.items():
        add(piece, score, kinds.NORMAL)
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    spec.trainer_spec.byte_fallback = True
    spec.normalizer_spec.name, spec.normalizer_spec.remove_extra_whitespaces = "identity", False
    return spec.SerializeToString()


@pytest.mark.parametrize("kind", ["merges", "unigram"])
def test_counts_equal_the_tokenizers(kind, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_TEXT", 150)
    monkeypatch.setattr(token_counts, "REMEMBERED", 100)
    model = unigram_model() if kind == "unigram" else token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter, exact = token_counts.PieceCounter(model), SentencePieceProcessor(model_proto=model)
    for text in made_up_texts():
        assert counter.count(text or "") == len(exact.encode(text or "")), text


def test_counts_of_real_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = SentencePieceProcessor(model_file=path)
    want = {r.doc_id: (len((r.text or "").split()), len(exact.encode(r.text or ""))) for r in docs.collect()}
    got = token_counts.count_tokens(docs, token_counts.read_model(path)).collect()
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in got} == want


def test_no_documents_and_null_ids(spark):
    model = unigram_model()
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, token_counts.count_tokens(docs, model).collect()), key=str) == [(None, 0, 0), (None, 2, 3)]
    assert token_counts.count_tokens(docs.limit(0), model).collect() == []
