"""Removal of repeated passages against a plain version of the same rule."""

import numpy as np
import pytest

import tarn.llm.repeats as repeats
from tarn.llm.repeats import deep_leaves, remove_repeats


def plain(docs, length=13):
    first = {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i, words in split.items():
        for k in range(len(words) - length + 1):
            key = tuple(words[k:k + length])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < i:
                gone.update(range(k, k + length))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("group", [1_000, 4_000_000])
def test_removal_equals_a_plain_version(spark, small, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", group)
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    passage = " ".join(f"p{i}" for i in range(20))
    docs += [(-5, passage), (9001, f"a {passage} b"), (9002, None), (9003, ""), (9004, "same " * 5000), (9005, "same " * 30 + "end"), (9006, passage[:30]), (9007, f"{passage} {passage}")]
    docs += [(10_000 + i, "the same long line stands in very many documents of this table and more") for i in range(200)]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(8)).collect()
    assert {r["doc_id"]: (r["n_words"], sum(b - a for a, b in r["removed"]), r["text"]) for r in got} == plain(docs) and len(got) == len(docs)


def test_odd_rows(spark):
    schema = "doc_id long, text string, bucket string"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    line = "one two three four five six seven eight nine ten eleven twelve thirteen"
    got = remove_repeats(spark.createDataFrame([(4, line, "x"), (4, line, None), (None, line, "y")], schema)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == [("4", line), ("4", line), ("None", "")]


def test_rows_that_share_an_id_are_cut_at_their_own_places(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    clean = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    docs = [(1, passage), (None, f"x y {passage} z"), (None, clean[0]), (None, clean[1]), (7, f"{passage} end"), (7, clean[2]), (7, clean[3])]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted([("1", passage), ("None", "x y z"), ("None", clean[0]), ("None", clean[1]), ("7", "end"), ("7", clean[2]), ("7", clean[3])])


def test_leaves_below_deep_nodes():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 3, 400).astype(np.uint64)
    at = rng.permutation(390)
    for length in (1, 4, 9):
        leaves, nodes = deep_leaves(words, at, length)
        paths = [tuple(words[i:i + length]) for i in at]
        assert sorted(leaves.tolist()) == [i for i, p in enumerate(paths) if paths.count(p) > 1]
        assert len({(paths[i], n) for i, n in zip(leaves, nodes.tolist())}) == len(set(nodes.tolist())) == len({paths[i] for i in leaves})
    assert len(deep_leaves(words[:0], at[:0], 3)[0]) == 0
