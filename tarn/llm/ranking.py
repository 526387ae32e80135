"""Ranked search over a corpus: the best documents for each text of a set, by weighted terms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint, pack, prepare, unpack
from tarn.llm.words import ALPHANUMERIC, hash_words, hashed

#: Terms of the items that are searched for at once; more items take several passes over the documents.
BLOCK_TERMS = 500_000
#: Share of a document's length, in percent, that counts against its terms.
LENGTH = 50
COUNTS = "ids array<long>, sizes binary, terms binary, docs binary, counts binary"
IMPACTS = "ids array<long>, starts binary, docs binary, impacts binary, both binary, cuts binary, joint binary"


@dataclass
class Items:
    """Texts to search for: their names, distinct terms (hashes, sorted) and, for each text, the places of its terms there."""

    names: list[str | None] = field(default_factory=list)
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    of: list[np.ndarray] = field(default_factory=list)


def read_items(items: DataFrame, item_id: str, text: str, size: int = BLOCK_TERMS) -> Iterator[Items]:
    """``items`` in blocks of about ``size`` terms, fetched one partition at a time."""
    names, terms, held = [], [], 0
    for name, value in items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        names.append(name)
        terms.append(np.unique(hash_words(np.frombuffer((value or "").encode(), np.uint8), ALPHANUMERIC)[0]))
        held += len(terms[-1])
        if held >= size:
            every = np.unique(np.concatenate(terms))
            yield Items(names, every, [np.searchsorted(every, x) for x in terms])
            names, terms, held = [], [], 0
    if held:
        every = np.unique(np.concatenate(terms))
        yield Items(names, every, [np.searchsorted(every, x) for x in terms])


def count_terms(docs: DataFrame, items: Items, doc_id: str, text: str) -> DataFrame:
    """For each slice of documents: their ids and sizes in terms, and how often each holds a term of ``items``, by term."""
    docs = prepare(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")))
    known = docs.sparkSession.sparkContext.broadcast(items.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for part in hashed(batches, ALPHANUMERIC):
            sizes = np.diff(part.bounds)
            term = np.minimum(np.searchsorted(terms, part.words), len(terms) - 1)
            at = np.flatnonzero(terms[term] == part.words)
            doc = np.searchsorted(part.bounds, at, "right") - 1
            pairs, counts = np.unique(term[at] * len(sizes) + doc, return_counts=True)
            packed = [sizes, pairs // len(sizes), pairs % len(sizes), counts]
            yield pa.RecordBatch.from_arrays([pa.array([part.rows["id"].to_pylist()], pa.list_(pa.int64())), *(pa.array([pack(x.astype(np.int64))], pa.binary()) for x in packed)], names=["ids", "sizes", "terms", "docs", "counts"])

    return docs.mapInArrow(run, COUNTS)


def statistics(counted: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms with repeats, and how many documents hold each term of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for sizes, terms in zip(batch["sizes"].to_pylist(), batch["terms"].to_pylist()):
                sizes = unpack(sizes, np.int64)
                total += np.append(np.bincount(unpack(terms, np.int64), minlength=n_terms), [np.count_nonzero(sizes), sizes.sum()])
        at = np.flatnonzero(total)
        yield pa.record_batch({"term": at, "n": total[at]})

    total = np.zeros(n_terms + 2, np.int64)
    for term, n in counted.select("sizes", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def pair_up(items: Items, holders: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pairs of terms, and for each item the pairs that cover its terms.

    Within an item the most frequent term goes with the next one and so on, so items share the pairs of common
    words, whose lists are longest.  A term left over is paired with itself.
    """
    numbers: dict[tuple[int, int], int] = {}
    of = []
    for terms in items.of:
        ordered = terms[np.argsort(-holders[terms], kind="stable")].tolist()
        ordered += ordered[-1:] * (len(ordered) % 2)
        of.append(np.array([numbers.setdefault(pair, len(numbers)) for pair in zip(ordered[::2], ordered[1::2])], np.int64))
    return np.array(list(numbers), np.int64).reshape(-1, 2), of


def impact_index(counted: DataFrame, pairs: np.ndarray, n_docs: int, n_words: int, holders: np.ndarray) -> DataFrame:
    """For each slice: what every term adds to a document's score, and for each pair the documents that hold both and the most it adds there."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = counted.sparkSession.sparkContext.broadcast((weights, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = shared.value
        for batch in batches:
            for ids, *packed in zip(*(batch[c].to_pylist() for c in ("ids", "sizes", "terms", "docs", "counts"))):
                sizes, terms, docs, counts = (unpack(x, np.int64) for x in packed)
                length = 100 - LENGTH + LENGTH * sizes * n_docs // max(n_words, 1)
                impacts = weights[terms] * (10**9 * counts // (1000 * counts + 20 * length[docs]))
                starts = np.searchsorted(terms, np.arange(len(weights) + 1))
                both, joint, held = [], np.zeros(len(pairs), np.int64), np.zeros(len(ids), np.int64)
                for i, (a, b) in enumerate(pairs.tolist()):
                    one, other = slice(starts[a], starts[a + 1]), slice(starts[b], starts[b + 1])
                    held[docs[one]] = impacts[one]
                    found = held[docs[other]] > 0 if a != b else np.zeros(other.stop - other.start, bool)
                    both.append(docs[other][found])
                    joint[i] = (held[docs[other]] + impacts[other])[found].max(initial=0)
                    held[docs[one]] = 0
                cuts = np.cumsum([0, *map(len, both)])
                out = [starts, docs, impacts, np.concatenate([*both, np.zeros(0, np.int64)]), cuts, joint]
                yield pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), *(pa.array([pack(x.astype(np.int64))], pa.binary()) for x in out)], names=["ids", "starts", "docs", "impacts", "both", "cuts", "joint"])

    return counted.mapInArrow(run, IMPACTS)


class Segment:
    """One slice of the index, opened for search."""

    def __init__(self, pairs: np.ndarray, *packed: bytes) -> None:
        self.pairs = pairs
        self.starts, self.docs, self.impacts, self.both, self.cuts, self.joint = (unpack(x, np.int64) for x in packed)
        most = np.zeros(len(self.starts), np.int64)
        np.maximum.at(most, np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), self.impacts)
        self.alone = most[pairs].max(1)
        self.most = np.maximum(self.alone, self.joint)

    def best(self, pairs: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score for the terms of ``pairs`` is at least ``floor``, with that score.

        The pairs that add least are left out first, as long as all of them together stay below the floor: a document that
        holds nothing else can't reach it.  The next pair often gets there only where both of its terms
        meet; then its stored intersection takes the place of the two longer lists.
        """
        pairs = pairs[np.argsort(self.most[pairs], kind="stable")]
        reach = np.cumsum(self.most[pairs])
        first = int(np.searchsorted(reach, floor))
        if first == len(pairs):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge, rest = pairs[first], reach[first] - self.most[pairs[first]]
        lists = [self.docs[self.starts[t]:self.starts[t + 1]] for t in np.unique(self.pairs[pairs[first + 1:]])]
        if rest + self.alone[edge] < floor:
            lists.append(self.both[self.cuts[edge]:self.cuts[edge + 1]])
        else:
            lists += [self.docs[self.starts[t]:self.starts[t + 1]] for t in self.pairs[edge]]
        docs = np.unique(np.concatenate(lists))
        scores = np.zeros(len(docs), np.int64)
        for i in range(len(pairs) - 1, -1, -1):
            for t in set(self.pairs[pairs[i]].tolist()):
                held = slice(self.starts[t], self.starts[t + 1])
                if held.start < held.stop:
                    at = np.minimum(np.searchsorted(self.docs[held], docs), held.stop - held.start - 1)
                    scores += np.where(self.docs[held][at] == docs, self.impacts[held][at], 0)
            able = scores + reach[i] - self.most[pairs[i]] >= floor
            docs, scores = docs[able], scores[able]
        return docs, scores


def search(index: DataFrame, pairs: np.ndarray, of: list[np.ndarray], top: int) -> DataFrame:
    """(item, doc_id, score): for each item the ``top`` best documents of every task, equal scores by id, null last."""
    shared = index.sparkSession.sparkContext.broadcast((pairs, of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, of = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(of)
        last = np.iinfo(np.int64).max
        for batch in batches:
            for ids, *packed in zip(*(batch[c].to_pylist() for c in ("ids", "starts", "docs", "impacts", "both", "cuts", "joint"))):
                segment, names = Segment(pairs, *packed), np.array([last if x is None else x for x in ids], np.int64)
                for item, own in enumerate(of):
                    known, scores = best[item]
                    # fewer than asked for so far: every score above 0 counts
                    docs, new = segment.best(own, int(scores[-1]) if len(scores) == top else 1)
                    if len(docs):
                        known, scores = np.append(known, names[docs]), np.append(scores, new)
                        order = np.lexsort((known, -scores))[:top]
                        best[item] = known[order], scores[order]
        for item, (known, scores) in enumerate(best):
            yield pa.record_batch({"item": pa.array([item] * len(known), pa.int32()), "doc_id": pa.array(known, mask=known == last), "score": scores})

    return index.mapInArrow(run, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each row of ``items``: item_id, rank, doc_id, score.

    A term is a run of digits, ASCII letters (A-Z as a-z) and characters beyond ASCII.  Rare terms weigh more, repeats add
    less and less, and long documents need more of them; only scores above 0 count.  Equal scores are ranked by
    id, null last.  Null and empty texts have no terms, so they are neither found nor searched for.  Rows that repeat
    an id are judged one by one, and an empty table gives no rows.
    """
    kind = items.schema[item_id].dataType
    found = docs.sparkSession.createDataFrame([], "item_id string, item int, rank int, doc_id long, score long")
    for block in read_items(items, item_id, item_text):
        counted = checkpoint(count_terms(docs, block, doc_id, text))
        n_docs, n_words, holders = statistics(counted, len(block.terms))
        pairs, of = pair_up(block, holders)
        scored = search(checkpoint(impact_index(counted, pairs, n_docs, n_words, holders)), pairs, of, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(list(enumerate(block.names)), "item int, item_id string")
        found = found.unionByName(names.join(ranked, "item"))
    return found.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
