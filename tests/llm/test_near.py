"""Near duplicates of texts and vectors against comparisons of all pairs."""

import re

import numpy as np
import pytest

import tarn.llm.groups as groups
from tarn.llm.near_text import near_duplicates, sketch
from tarn.llm.near_vectors import near_vectors


def least_reachable(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in np.flatnonzero(linked[i]).tolist():
            a, b = root[i], root[j]
            if a != b:
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_all_pairs(spark, small, percent, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 20)
    rng = np.random.default_rng(4)
    texts = [r[0] for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()][:80]
    base = [f"w{i}" for i in range(120)]
    for _ in range(60):  # one family, of which only some pairs are alike enough
        words = list(base)
        for i in rng.integers(0, 120, rng.integers(1, 4)):
            words[i] = f"x{rng.integers(9999)}"
        texts.append(" ".join(words))
    texts += [None, "", "one two", "ONE  two", "two one", " ".join(base), " ".join(base).upper(), "a b c d e", "a b c d e f"]
    sets = [shingle_set(t) for t in texts]
    linked = np.array([[bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets])
    root = least_reachable(len(texts), linked)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    got = {r["doc_id"]: r for r in near_duplicates(df, percent).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in got.values())


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    got = near_duplicates(spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "a b"), (None, "a b"), (3, None)], schema)).collect()
    assert sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in got) == [("1", 1, True), ("2", 1, False), ("2", 1, False), ("3", 3, True), ("None", None, True)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    common = rng.integers(1, 1 << 62, 600, dtype=np.uint64)
    a, b = np.unique(common[:500]), np.unique(common[100:])
    got = sketch([a, b, common[:1], common[:0]], 2000)
    assert (got[:3] != np.iinfo(np.uint64).max).all() and (got[3] == np.iinfo(np.uint64).max).all()
    assert abs((got[0] == got[1]).mean() - 400 / 600) < 0.05


def test_vectors_equal_all_pairs(spark, small, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 10)
    rng = np.random.default_rng(6)
    vectors = [r[0] for r in spark.read.parquet(f"{small}/embeddings.parquet").select("embedding").collect()]
    width = len(vectors[0])
    centre = rng.standard_normal(width)
    vectors += [(centre + rng.standard_normal(width) * 0.18).tolist() for _ in range(60)]  # cosines around the least one
    vectors += [vectors[5]] * 4 + [(np.array(vectors[5]) * 3).tolist(), None, [0.0] * width, [float("nan")] * width, [None, *[1.0] * (width - 1)], [1.0, 2.0], [2.0, 4.0]]
    as_floats = [None if v is None or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v, "f4").astype(float) for v in vectors]
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            a, b = as_floats[i], as_floats[j]
            linked[i, j] = i != j and a is not None and b is not None and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.95
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    want = linked.sum(1)
    assert sum(got[i]["n_links"] for i in range(n)) >= 0.995 * want.sum() and all(got[i]["n_links"] <= want[i] for i in range(n))
    assert [got[i]["component_id"] for i in range(n)] == least_reachable(n, linked)


def test_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_long_chain_is_one_component(spark):
    got = groups.components(spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: 0 for i in range(201)} | {500: 500, 501: 500} and len(got) == 203
