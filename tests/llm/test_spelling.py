"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

import pytest

from tarn.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, length=5, least=3):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= least}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("task_words", [50_000, 40])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, task_words):
    # few words for each task, so that common halves are dealt to several
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    rnd = random.Random(task_words)
    words = ["".join(rnd.choice("abéÉB") for _ in range(rnd.randint(3, 9))) for _ in range(400)]
    texts = [None, "", "12 ... ×÷", "a" * 3000, *["a" * 3001] * 3, *[" ".join(rnd.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) + "!" for _ in range(150)]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    got = spelling.group_spellings(docs).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == plain(texts)


def test_empty_tables_have_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,)], "text string")).collect() == []
