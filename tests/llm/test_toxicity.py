"""The toxicity network on texts it never saw, and its handling of odd rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tarn.llm.toxicity import descend, fit, held_out, number_words, score_toxicity, untrained
from tarn.llm.words import ALPHANUMERIC, hashed


def test_held_out_accuracy(spark, small):
    # made-up insults in made-up texts
    rng = np.random.default_rng(2)
    plain, bad = [f"{a}{b}" for a in "ka lo mi nu re so ta vu".split() for b in "ben dor fin gal han jor".split()], ["zorkhead", "zorkface", "grimble"]
    rows = []
    for i in range(900):
        words = rng.choice(plain, rng.integers(20, 200)).tolist()
        toxic = int(i % 6 == 0)
        for _ in range(toxic * int(rng.integers(1, 4))):
            words.insert(int(rng.integers(len(words))), str(rng.choice(bad)).title())
        rows.append((i, " ".join(words), toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    got = score_toxicity(df, model).where(held_out(F.col("doc_id"))).collect()
    assert len(got) > 100 and np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in got]) >= 0.97
    long = " ".join(plain * 2000) + " zorkhead " + " ".join(plain * 2000)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, long, None), (4, long.replace("zorkhead", ""), None)], "doc_id long, text string, score string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] < 0.5 and scores[4] < 0.5 <= scores[3]
    assert score_toxicity(odd.where("false"), model).collect() == []


def test_without_labels_nothing_is_toxic(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).where("score >= 0.5").count() == 0


def _numbers(texts):
    for part in hashed([pa.RecordBatch.from_pydict({"text": texts})], ALPHANUMERIC):
        return number_words(part)


def test_training_beats_the_start():
    # made-up insults in made-up texts
    rng = np.random.default_rng(4)
    labels = np.arange(600) % 4 == 0
    texts = [_numbers([" ".join([*rng.choice([f"w{i}" for i in range(80)], 40), *(["zorkhead"] if y else []), "end"])]) for y in labels]
    right = []
    for model in (untrained(texts[:400]), descend(texts[:400], labels[:400].astype(float))):
        logits = np.array([model.logits(t)[0] for t in texts[400:]])
        right.append((logits[labels[400:]][:, None] > logits[~labels[400:]]).mean())
    assert right[0] < 0.8 and right[1] > 0.99


def test_a_text_scores_the_same_beside_any_other():
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["red", "green", "blue", "zorkhead"], n)) for n in (1, 2, 5, 1, 30)] + [""]
    alone = [_numbers([t]) for t in texts]
    model = descend(alone, np.array([1, 0, 1, 0, 1, 0.0]))
    assert np.allclose(model.logits(_numbers(texts)), [model.logits(t)[0] for t in alone], atol=1e-5)
