"""SentencePiece encoding against the reference library, and exact round trips."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsmith.llm.pieces import PieceTokenizer, decode, differences, encode, encode_packed, load_model


@pytest.fixture(scope="module")
def model():
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_equals_sentencepiece_on_all_documents(spark, sf0001, model):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    assert differences(model, [t for t in texts if t]) == []


def test_equals_sentencepiece_on_odd_texts(model):
    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=20))
    def check(texts):
        assert differences(model, texts) == []

    check()


def test_decoding_restores_texts(documents, model):
    rows = [(1, "Zwei  Wörter\n"), (2, ""), (3, None), (4, " lead"), (4, " lead"), (None, "日本" * 30_000), (5, "a▁b")]
    encoded = encode(documents(rows).withColumn("ids", F.lit("clash")), model)
    restored = decode(encoded.select("row.doc_id", "ids", "round_trip"), model).collect()
    assert sorted((str(r.row.doc_id), r.text, r.row.round_trip) for r in restored if r.row.doc_id != 3) == sorted(
        (str(i), t.replace("▁", " "), "▁" not in t) for i, t in rows if t is not None)
    assert [(r.text, r.row.ids) for r in restored if r.row.doc_id == 3] == [(None, None)]
    assert encode(documents([]), model).count() == 0


def test_packed_ids_are_those_of_the_encoding(documents, model):
    docs = documents([(1, "Zwei  Wörter\n"), (2, ""), (3, None), (4, "日本" * 3_000)])
    expected = sorted(r.ids or [] for r in encode(docs, model).select("ids").collect())
    for id_bytes in (2, 4):
        packed = encode_packed(docs, model, id_bytes=id_bytes).collect()
        assert sorted(np.frombuffer(r.tokens, f"<u{id_bytes}").tolist() for r in packed) == expected
    with pytest.raises(ValueError, match="more pieces"):
        encode_packed(docs, model, id_bytes=1)


def test_forgets_long_words_and_a_full_store(model, monkeypatch):
    monkeypatch.setattr("feedsmith.llm.pieces.REMEMBERED_BYTES", 500)
    tokenizer = PieceTokenizer(model)
    first = tokenizer.encode(["one two three four five", "x" * 5_000])
    assert max(map(len, tokenizer.known)) < 100
    assert tokenizer.encode(["one two three four five", "x" * 5_000]) == first
    assert tokenizer.encode(["six"]) and len(tokenizer.known) == 1
