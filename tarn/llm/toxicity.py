"""Toxicity of texts by a small convolutional network over hashed words, trained here."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import pack, prepare, unpack
from tarn.llm.words import ALPHANUMERIC, Texts, hash_words, hashed, word_values

#: Labelled texts that the network learns from, at most; those with the least hashed ids.
SAMPLE = 6_000
VOCABULARY_BITS = 17
STEM_BYTES = 4
SIZE, WIDTHS, FILTERS = 8, (1, 2, 3), 6
EPOCHS, BATCH = 4, 32
#: Speed of the embeddings, and of the other layers.
WORD_RATE, RATE = 0.3, 0.03
#: A toxic text that is missed weighs as much as so many clean ones that are taken for toxic.
MISS_WEIGHT = 3.0
#: Logit of every text where the labels tell nothing apart.
CERTAIN = 8.0
#: Frequent words by which a text's language is told; no other source of it is used.
COMMON_WORDS = {
    "en": "the of and to in that is was for it with as on be by at this are",
    "de": "der die das und ein eine nicht mit sich von zu im den auf ist für",
    "fr": "le la les des et un une du que qui dans pour pas sur est avec",
    "es": "el los las y en un una que por con para se del al lo como",
}
#: Toxic and clean training texts of a language from which it gets a threshold of its own.
LEAST_TOXIC = 30


@dataclass
class Words:
    """Numbers of the words and of their first letters, with two empty places after each text."""

    word: np.ndarray
    stem: np.ndarray
    first: np.ndarray
    language: np.ndarray


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    hashes, owner = [], []
    for k, words in enumerate(COMMON_WORDS.values()):
        found = hash_words(np.frombuffer(words.encode(), np.uint8), ALPHANUMERIC)[0]
        hashes.append(found)
        owner.append(np.full(len(found), k))
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    return hashes[order], owner[order]


def number_words(part: Texts) -> Words:
    data = np.frombuffer(part.data, np.uint8)
    stems = word_values(data, part.starts, np.minimum(part.ends, part.starts + STEM_BYTES), ALPHANUMERIC)
    text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    place = np.arange(len(part.words)) + 2 * text
    out = np.zeros((2, len(part.words) + 2 * (len(part.bounds) - 1)), np.int32)
    shift = np.uint64(64 - VOCABULARY_BITS)
    out[0, place], out[1, place] = (part.words >> shift) | np.uint64(1), (stems >> shift) | np.uint64(1)
    known, owner = _language_table()
    at = np.minimum(np.searchsorted(known, part.words), len(known) - 1)
    hit = known[at] == part.words
    # a word that two languages share counts for the one whose entry is found
    votes = np.zeros((len(part.bounds) - 1, len(COMMON_WORDS)), np.int64)
    np.add.at(votes, (text[hit], owner[at[hit]]), 1)
    return Words(out[0], out[1], part.bounds[:-1] + 2 * np.arange(len(part.bounds) - 1), votes.argmax(1))


@dataclass
class ToxicityModel:
    """Embeddings of words and stems, filters over 1 to 3 words with their greatest response, and a logistic layer.

    ``thresholds`` holds, by language as told from the text, the response that is as likely toxic as not.
    """

    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray

    def responses(self, word: np.ndarray, stem: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; none at the empty places, from which a filter would reach the next text."""
        x = self.words[word] + self.stems[stem]
        out = np.zeros((len(x), len(WIDTHS) * FILTERS), np.float32)
        for i, (width, w) in enumerate(zip(WIDTHS, self.filters)):
            part = out[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(width):
                part[:len(x) - k] += x[k:] @ w[k]
        out[word == 0] = 0
        return out

    def logits(self, words: Words) -> np.ndarray:
        """One value per text; whole texts, in pieces of bounded size."""
        best = np.zeros((len(words.first), len(WIDTHS) * FILTERS), np.float32)
        step, overlap = 1 << 15, max(WIDTHS) - 1
        for a in range(0, len(words.word), step):
            b = min(a + step, len(words.word))
            got = self.responses(words.word[a:b + overlap], words.stem[a:b + overlap])[:b - a]
            one, two = np.searchsorted(words.first, a, "right") - 1, np.searchsorted(words.first, b)
            cuts = np.maximum(words.first[one:two] - a, 0)
            best[one:two] = np.maximum(best[one:two], np.maximum.reduceat(got, cuts, axis=0))
        return best @ self.weights + self.bias

    def score(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(words) - self.thresholds[words.language], -30, 30)))


def _descend(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float, rows=slice(None)) -> None:
    """A step against the gradient, shorter where the gradients so far (their ``squares``, summed) were large."""
    squares[rows] += gradient ** 2
    values[rows] -= rate * gradient / np.sqrt(squares[rows])


def _learn(model: ToxicityModel, squares: list[np.ndarray], texts: list[Words], errors) -> None:
    """One step on a batch; through the maximum, the strongest place of each filter in each text learns."""
    word, stem = (np.concatenate(x) for x in ([t.word for t in texts], [t.stem for t in texts]))
    bounds = np.cumsum([0, *(len(t.word) for t in texts)])
    got = model.responses(word, stem)
    at = np.stack([got[a:b].argmax(0) + a for a, b in zip(bounds, bounds[1:])])
    top = np.maximum(np.take_along_axis(got, at, 0), 0)
    error = errors(top @ model.weights + model.bias)[:, None]
    back = error * model.weights * (top > 0)
    places, steps = [], []
    for i, (width, w) in enumerate(zip(WIDTHS, model.filters)):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        change = np.zeros_like(w)
        for k in range(width):
            p = np.minimum(at[:, own] + k, len(word) - 1)
            change[k] = np.einsum("tf,tfs->sf", back[:, own], model.words[word[p]] + model.stems[stem[p]]) / len(texts)
            places.append(p.ravel())
            steps.append((back[:, own, None] * w[k].T).reshape(-1, SIZE))
        _descend(w, squares[i], change, RATE)
    places, steps = np.concatenate(places), np.concatenate(steps)
    for table, seen, numbers in ((model.words, squares[-4], word), (model.stems, squares[-3], stem)):
        rows, owner = np.unique(numbers[places], return_inverse=True)
        change = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(change, owner, steps)
        _descend(table, seen, change * (rows > 0)[:, None], WORD_RATE, rows)
    _descend(model.weights, squares[-2], (error * top).mean(0), RATE)
    _descend(model.bias, squares[-1], error.mean(0), RATE)


def untrained(texts: list[Words], seed: int = 13) -> ToxicityModel:
    """Random filters and small random embeddings for the words of the texts; other words have none."""
    rng = np.random.default_rng(seed)
    tables = []
    for numbers in ([t.word for t in texts], [t.stem for t in texts]):
        table, seen = np.zeros((1 << VOCABULARY_BITS, SIZE), np.float32), np.unique(np.concatenate(numbers))
        table[seen] = rng.normal(0, 0.03, (len(seen), SIZE))
        table[0] = 0
        tables.append(table)
    filters = [rng.normal(0, 1 / np.sqrt(SIZE * w), (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    return ToxicityModel(*tables, filters, np.ones(len(WIDTHS) * FILTERS, np.float32), np.full(1, -1, np.float32), np.zeros(len(COMMON_WORDS), np.float32))


def descend(texts: list[Words], labels: np.ndarray, seed: int = 13) -> ToxicityModel:
    """A network trained by gradient descent in small batches, both labels weighing alike; thresholds stay at 0."""
    model = untrained(texts, seed)
    squares = [np.full_like(x, 1e-6) for x in (*model.filters, model.words, model.stems, model.weights, model.bias)]
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            some = order[i:i + BATCH]
            _learn(model, squares, [texts[k] for k in some], lambda logits: ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[some]) * balance[some]).astype(np.float32))
    return model


def train(texts: list[Words], labels: np.ndarray) -> ToxicityModel:
    """Fit on single texts and labels 0 or 1.

    The thresholds come from texts held back: each half is judged by a network that learned from the other.
    """
    if not len(labels) or labels.min() == labels.max():  # nothing to tell apart
        table, filters = np.zeros((1 << VOCABULARY_BITS, SIZE), np.float32), [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS]
        return ToxicityModel(table, table, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(1, CERTAIN if len(labels) and labels.min() == 1 else -CERTAIN, np.float32), np.zeros(len(COMMON_WORDS), np.float32))
    model = descend(texts, labels)
    # both labels dealt evenly over the halves
    half = np.zeros(len(labels), int)
    for y in (0, 1):
        half[labels == y] = np.arange((labels == y).sum()) % 2
    logits = np.zeros(len(labels))
    for k in (0, 1):
        if labels[half != k].min() == labels[half != k].max():  # too few labels to hold any back
            judge = model
        else:
            judge = descend([t for t, h in zip(texts, half) if h != k], labels[half != k])
        logits[half == k] = [judge.logits(t)[0] for t, h in zip(texts, half) if h == k]
    language = np.array([t.language[0] for t in texts])
    model.thresholds[:] = _best_threshold(logits, labels)
    for k in range(len(COMMON_WORDS)):
        own = language == k
        if labels[own].sum() >= LEAST_TOXIC and (labels[own] == 0).sum() >= LEAST_TOXIC:
            model.thresholds[k] = _best_threshold(logits[own], labels[own])
    return model


def _best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Where least weight falls on the wrong side; the middle of the widest such gap."""
    order = np.argsort(logits)
    x, y = np.concatenate([[logits.min() - 2], logits[order], [logits.max() + 2]]), labels[order]
    wrong = np.append(0, np.cumsum(y)) * MISS_WEIGHT + np.append(np.cumsum((1 - y)[::-1])[::-1], 0)
    gap = np.where(wrong <= wrong.min() + 1e-9, np.diff(x), -1)
    k = int(gap.argmax())
    return float(x[k] + x[k + 1]) / 2


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by their checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model from at most SAMPLE labelled texts outside the held-out fifth."""
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").where(F.col("id").isNotNull() & ~held_out(F.col("id")))
    chosen = chosen.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashed(batches, ALPHANUMERIC):
            found = number_words(part)
            ends = np.append(found.first[1:], len(found.word))
            columns = [[pack(x[a:b]) for a, b in zip(found.first, ends)] for x in (found.word, found.stem)]
            yield pa.RecordBatch.from_arrays([part.rows["id"], part.rows["label"], *(pa.array(x, pa.binary()) for x in columns), pa.array(found.language)], names=["id", "label", "word", "stem", "language"])

    schema = f"id {sample.schema['id'].dataType.simpleString()}, label int, word binary, stem binary, language long"
    rows = sorted(sample.mapInArrow(read, schema).limit(2 * SAMPLE).collect(), key=lambda r: (r["id"], r["word"]))
    texts = [Words(unpack(r["word"], np.int32), unpack(r["stem"], np.int32), np.zeros(1, np.int64), np.array([r["language"]])) for r in rows]
    return train(texts, np.array([r["label"] for r in rows], np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: 0 to 1, at least 0.5 where ``text`` is likelier toxic than not.

    Only the text decides, and all of it.  Null and empty texts score as a text without any known word.  A
    column of that name is replaced.
    """
    docs = prepare(docs)
    kept = [c for c in docs.columns if c.lower() != "score"]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashed(batches, ALPHANUMERIC, "__text"):
            scores = sent.value.score(number_words(part))
            yield pa.RecordBatch.from_arrays([*part.rows.columns[:-1], pa.array(scores.astype(np.float64))], names=[*kept, "score"])

    columns = [F.col(f"`{c}`") for c in kept]
    return docs.select(*columns, F.col(text).alias("__text")).mapInArrow(run, docs.select(*columns, F.lit(0.0).alias("score")).schema)
