"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from tarn.llm import ranking


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for name, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, i is None, i or 0, i)] if score else []
        out += [(name, k + 1, x[3], -x[0]) for k, x in enumerate(sorted(scores, key=lambda x: x[:3])[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [500_000, 20])
def test_ranks_equal_scores_of_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É1", "é1", "日本", "The", "the"]
    text = lambda n: " ".join(rnd.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rnd.randint(1, 60))) for i in range(600)]
    # made up for the test: rows without id, text or words, copies, and a very long text
    docs += [(None, "w1 w2"), (None, "w1 w2"), (7, "w1"), (601, None), (602, ""), (603, "... -"), (604, "w3 " * 30_000), *[(i, "w5 w6 w7") for i in range(700, 760)]]
    items = [("a", text(12)), ("b", text(30)), ("b", "w5 w6"), (None, "w1 w2"), ("c", None), ("d", "nowhere"), ("e", "")]
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id string, text string"), top=20)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 20)


def test_later_segments_are_cut_by_the_scores_of_earlier_ones(spark, small, monkeypatch):
    monkeypatch.setattr("tarn.llm.words.slices.__defaults__", ("text", 20_000))
    docs = spark.read.parquet(f"{small}/documents.parquet").coalesce(1)
    items = spark.read.parquet(f"{small}/benchmark.parquet").limit(5)
    got = ranking.rank_documents(docs, items, top=5).collect()
    want = plain([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 5)
    assert sorted(map(tuple, got), key=str) == want


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranking.rank_documents(docs, items.where("false")).collect() == []
    empty = ranking.rank_documents(docs.where("false"), items)
    assert empty.collect() == [] and dict(empty.dtypes)["item_id"] == "int"
