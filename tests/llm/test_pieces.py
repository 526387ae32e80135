"""Piece ids and decoded texts against the sentencepiece library on whole texts."""

import os
import random

import pytest

from tarn.llm.pieces import decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rnd = random.Random(3)
    letters = "aaabtheinr  ▁▁\n\t.,'12é日本ё😀\x00​<s></s>ﬁ"
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 80))) for _ in range(2000)]
    return [None, "", " ", "   ", "the cat", "the cat", "<s> <unk> <0x0A>", "a" * 50_000, " " * 5_000, "word " * 20_000, *made]


def test_ids_and_texts_equal_the_library(spark, small, model):
    from sentencepiece import SentencePieceProcessor

    plain = SentencePieceProcessor(model_file=model)
    made = spark.createDataFrame([(i, t, "old") for i, t in enumerate(odd_texts())], "doc_id long, text string, IDS string")
    for docs in (made, spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")):
        texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        encoded = encode_pieces(docs, model)
        assert encoded.columns == ["doc_id", "text", "ids"]
        got = decode_pieces(encoded.withColumnRenamed("text", "before"), model).collect()
        assert len(got) == len(texts)
        for r in got:
            expected = plain.encode(texts[r["doc_id"]])
            assert list(r["ids"]) == expected and r["text"] == plain.decode(expected), texts[r["doc_id"]][:80]


def test_missing_lists_and_empty_tables(spark, model):
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r["text"] for r in decode_pieces(rows, model).collect()] == ["", ""]
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "text string"), model), model).collect() == []
