"""Token counts and passage search against plain versions of the same rules."""

import hashlib
import os
import re

import numpy as np
import pytest

from tarn.llm.phrases import build_index, contamination, find_phrases, phrases
from tarn.llm.tokens import count_tokens
from tarn.llm.words import ALPHANUMERIC, hash_words

TEXTS = [None, "", " ", "the cat sat on the mat", "a  b\n\nc   d　e it's <|endoftext|> x<|endoftext|>y", "Grüße an école 12345\tend ",
         "line\nbreak \n mixed", "x" * 3000 + " y", "word " * 20000, "漢字 かな 漢字", "  a  b", "é ́ z", "the cat sat on the mat"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(rows, small, spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        plain = lambda t: len(model.encode(t, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = lambda t: len(model.encode(t))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for df in (rows, docs.select("doc_id", "text")):
        got = count_tokens(df, path).collect()
        assert len(got) == df.count()
        for r in got:
            text = r["text"] or ""
            assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), plain(text)), text[:80]


def test_token_counts_of_an_empty_table(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(rows.where("false"), path).collect() == []


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_contamination(docs, items, length=10):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    windows = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        n = min(length, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(name))
    out = []
    for doc_id, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out)


def test_contamination_equals_a_plain_scan(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    passage = items[3][1]
    docs += [(9001, "start " + passage.upper() + " end"), (9002, None), (9003, ""), (9004, "short-item!"), (9005, "the short"), (9006, "item here"),
             (9007, "short item " * 50)]
    items += [(900, "Short ITEM"), (901, None), (902, "..."), (10, passage)]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r)[:6] for r in got.collect()) == plain_contamination(docs, items)


def test_benchmark_in_blocks_gives_the_same(spark, small, monkeypatch):
    import tarn.llm.phrases as phrases

    docs = spark.read.parquet(f"{small}/documents.parquet")
    items = spark.read.parquet(f"{small}/benchmark.parquet")
    whole = sorted(map(tuple, contamination(docs, items).collect()))
    real = phrases.blocks
    monkeypatch.setattr(phrases, "blocks", lambda b: real(b, size=400))
    assert sorted(map(tuple, contamination(docs, items).collect())) == whole
    assert contamination(docs.where("false"), items).collect() == []
    assert contamination(docs, items.where("false")).where("contaminated").collect() == []


def test_rows_and_items_that_share_an_id(spark, monkeypatch):
    import tarn.llm.phrases as phrases

    docs = spark.createDataFrame([(None, "red fox"), (None, "a blue cat"), (None, "nothing"), (3, "red fox blue cat"), (3, "x"), (3, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox"), (1, "blue cat"), (2, "cat")], "item_id long, text string")
    real = phrases.blocks
    for size in (1, 1000):
        monkeypatch.setattr(phrases, "blocks", lambda b: real(b, size=size))
        got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["n_items"]) for r in contamination(docs, items).collect()]
        assert sorted(got) == [("3", 1, 0, 0), ("3", 1, 0, 0), ("3", 4, 4, 2), ("None", 1, 0, 0), ("None", 2, 2, 1), ("None", 3, 2, 2)], size


def test_near_matches_allow_other_words_between(spark):
    docs = spark.createDataFrame([(1, "red fox and then a quick jump"), (2, "red fox"), (3, "jump " + "filler " * 30 + "red fox quick")], "doc_id long, text string")
    found = find_phrases(build_index(docs), [("a", b"quick red fox jump")], slop=8)
    assert {r["id"]: (r["items"], r["near"]) for r in found.collect()} == {1: ([], ["a"]), 2: ([], []), 3: ([], [])}


def test_phrases_and_their_holders():
    items = [b"a b c a b c a", b"", b"a b", b"b c a b", b"a b", b"x y z"]
    for length in (1, 2, 3):
        want = {}
        for k, item in enumerate(items):
            words = hash_words(np.frombuffer(item, np.uint8), ALPHANUMERIC)[0].tolist()
            n = min(length, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                want.setdefault(tuple(words[i:i + n]), set()).add(k)
        assert {tuple(t): set(p.holders(r)) for p in phrases(items, length) for r, t in enumerate(p.terms.tolist())} == want
