"""Spelling variants: the words of a corpus, each tied to the frequent word that it differs from by one letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint, partitions, prepare
from tarn.llm.words import slices

#: Letters of ASCII and of U+00C0 to U+00FF.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that one task indexes, about; a key with more of them is dealt to several tasks.
TASK_WORDS = 50_000
#: Distinct words counted before they are passed on.
COUNTED = 200_000
#: Words that are searched together.
QUERIES = 2_000


class Vocabulary:
    """Suffix ranks over words between delimiters; an interval of ranks stands for all places where a text occurs.

    Words are stored backwards, so that an interval is narrowed by the next letter of a word that is read forwards.
    """

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(w[::-1] + "\0" for w in words).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(letters, return_inverse=True)
        n = self.size = len(text)
        ends = np.flatnonzero(text == 0)
        self.word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        left = ends[self.word] - np.arange(n)
        # ranks by the first letters, as many as fit into 63 bits, then by twice as many in each turn; none looks beyond its word
        bits = int(len(self.alphabet)).bit_length()
        reach, rank = 63 // bits, np.zeros(n, np.int64)
        for i in range(reach):
            rank = (rank << bits) | np.where(i <= left, text[np.minimum(np.arange(n) + i, n - 1)], 0)
        rank = np.unique(rank, return_inverse=True)[1]
        while reach <= left.max(initial=0):
            after = np.where(reach <= left, rank[np.minimum(np.arange(n) + reach, n - 1)] + 1, 0)
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            reach *= 2
        self.place = np.argsort(rank, kind="stable")
        self.before = text[self.place - 1]
        self.order = np.sort(self.before * (n + 1) + np.arange(n))
        self.count = len(words)

    def step(self, letter: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bound of an interval after one more letter."""
        return np.searchsorted(self.order, letter * (self.size + 1) + at)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that can follow in each interval, as (index of the interval, letter)."""
        many = high - low > len(self.alphabet)
        wide, narrow = np.flatnonzero(many), np.flatnonzero(~many)
        sizes = (high - low)[narrow]
        at = np.repeat(low[narrow] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(narrow, sizes) * len(self.alphabet) + self.before[at])
        pairs = np.concatenate([pairs, (wide[:, None] * len(self.alphabet) + np.arange(len(self.alphabet))).ravel()])
        pairs = pairs[pairs % len(self.alphabet) > 0]
        return pairs // len(self.alphabet), pairs % len(self.alphabet)

    def near(self, words: list[str], exact: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index in ``words``, index of an indexed word) that differ by one letter after the first ``exact`` ones.

        ``own``: 1 for each of ``words`` that is itself indexed, else 0.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes) - sizes
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        text = np.searchsorted(self.alphabet, letters)
        text[self.alphabet[np.minimum(text, len(self.alphabet) - 1)] != letters] = len(self.alphabet)
        query = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.count)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        held: list[tuple[np.ndarray, ...]] = []
        at = 0
        while len(query):
            # an error here: a letter more, another one, or one less
            branch = exact[query] <= at
            q, lo, hi = query[branch], low[branch], high[branch]
            i, letter = self.letters(lo, hi)
            lo2, hi2, q2 = self.step(letter, lo[i]), self.step(letter, hi[i]), q[i]
            rest = at < sizes[q2]
            other = rest & (letter != text[np.minimum(begin[q2] + at, len(text) - 1)])
            held += [(q2, np.full(len(q2), at), lo2, hi2), (q2[other], np.full(other.sum(), at + 1), lo2[other], hi2[other])]
            shorter = at < sizes[q]
            held.append((q[shorter], np.full(shorter.sum(), at + 1), lo[shorter], hi[shorter]))
            # no error yet; where only the word itself is left, there is nothing near
            on = at < sizes[query]
            query, low, high = query[on], low[on], high[on]
            letter = text[begin[query] + at]
            low, high = self.step(letter, low), self.step(letter, high)
            on = high - low > own[query]
            query, low, high = query[on], low[on], high[on]
            at += 1
        if not held:
            return found[0]
        query, at, low, high = (np.concatenate(x) for x in zip(*held))
        while len(query):
            on = high > low
            query, at, low, high = query[on], at[on], low[on], high[on]
            done = at == sizes[query]
            first, last = self.step(np.int64(0), low[done]), self.step(np.int64(0), high[done])
            whole = last > first
            # words are distinct, so a whole word has one place
            found.append((query[done][whole], self.word[self.place[self.order[first[whole]]]]))
            query, at, low, high = query[~done], at[~done], low[~done], high[~done]
            letter = text[begin[query] + at]
            low, high, at = self.step(letter, low), self.step(letter, high), at + 1
        pairs = np.unique(np.concatenate([q * (self.size + 1) + w for q, w in found]))
        return pairs // (self.size + 1), pairs % (self.size + 1)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in ``text``: word, n.  Words are runs of letters, A-Z as a-z; null has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for _, texts in slices(batches, "__text"):
            for x in texts:
                # the lower case of bytes leaves letters beyond ASCII as they are
                counts.update(RUN.findall(x.lower().decode("utf-8", "replace")))
            if len(counts) > COUNTED:
                yield pa.record_batch({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})
                counts.clear()
        yield pa.record_batch({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = prepare(docs).select(F.col(text).alias("__text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n) for every two of the distinct ``words`` (word, n) that differ by one letter; n is that of ``near``.

    Two such words share their first half, or their last one when both are read backwards.  So each word goes to the tasks
    of its possible halves, and each task indexes its words and looks for those with the same half and one error after it.
    """
    size = F.char_length("word")
    sides = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    text = F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word"))
    half = lambda other: F.floor((size + F.col("side") + other) / 2).cast("int")
    placed = sides.select("side", text.alias("text"), "n", half(0).alias("exact"), F.explode(F.array_distinct(F.array(half(-1), half(0), half(1)))).alias("half"))
    placed = checkpoint(placed.withColumn("key", F.substring("text", F.lit(1), F.col("half"))).withColumn("query", F.col("half") == F.col("exact")))
    parts = partitions(words.sparkSession, placed.count(), TASK_WORDS)
    large = checkpoint(placed.groupBy("side", "key").count().where(F.col("count") > TASK_WORDS)
                       .select("side", "key", F.ceil(F.col("count") / TASK_WORDS).cast("int").alias("blocks")))
    dealt = placed.join(large, ["side", "key"], "left").withColumn("own", F.pmod(F.xxhash64("text"), F.coalesce("blocks", F.lit(1))).cast("int"))
    every = F.when(F.col("query") & F.col("blocks").isNotNull(), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    dealt = dealt.withColumn("block", F.explode(every)).select("side", "key", "block", "text", "n", "exact", "query", (F.col("block") == F.col("own")).alias("indexed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = [b for b in batches if b.num_rows]
        rows = pa.Table.from_batches(every).select(["side", "text", "n", "exact", "query", "indexed"]) if every else None
        for side in (0, 1) if every else ():
            own = rows.filter(pa.compute.equal(rows["side"], side))
            indexed = own.filter(own["indexed"]).group_by("text").aggregate([("n", "max")])
            queries = own.filter(own["query"]).group_by(["text", "exact"]).aggregate([("indexed", "max")])
            if not indexed.num_rows or not queries.num_rows:
                continue
            known, counts = indexed["text"].to_pylist(), indexed["n_max"].to_numpy()
            vocabulary, held = Vocabulary(known), set(known)
            for at in range(0, queries.num_rows, QUERIES):
                some = queries.slice(at, QUERIES)
                texts = some["text"].to_pylist()
                q, w = vocabulary.near(texts, some["exact"].to_numpy(), np.fromiter((x in held for x in texts), np.int64, len(texts)))
                turn = slice(None, None, -1 if side else 1)
                yield pa.record_batch({"word": pa.array([texts[i][turn] for i in q], pa.string()), "near": pa.array([known[i][turn] for i in w], pa.string()), "n": counts[w]})

    found = dealt.repartition(parts, "side", "key", "block").mapInArrow(run, "word string, near string, n long")
    # some pairs share both halves
    return found.groupBy("word", "near").agg(F.max("n").alias("n"))


def follow(links: DataFrame) -> DataFrame:
    """(word, root) for ``links`` (word, form) without circles: the last word that forms lead to.

    Each turn doubles the steps that a link spans.
    """
    links = checkpoint(links.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpoint(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def group_spellings(docs: DataFrame, text: str = "text", length: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Every word of at least ``length`` letters and ``least`` occurrences with its usual spelling: word, form, root, n, n_near, form_n.

    Two words are near if one letter more, less or other makes one of the other.  A word's ``form`` is its most frequent
    near word (of equal ones the first in code-point order), if it occurs at least ``times`` as often, and
    ``root`` is where forms lead in the end: the word itself if it has none.  ``n_near`` counts near words.  Null
    and empty texts hold no words, repeated rows count again, and an empty table gives no rows.
    """
    if length < 2 or times <= 1:
        raise ValueError("words need two letters, and a form must be more frequent than its variants")
    words = checkpoint(count_words(docs, text).where((F.char_length("word") >= length) & (F.col("n") >= least)))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    form = -F.col("best.n") >= times * F.col("n")
    formed = checkpoint(words.join(best, "word", "left").select(
        "word", F.when(form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(form, -F.col("best.n")).alias("form_n")))
    roots = follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
