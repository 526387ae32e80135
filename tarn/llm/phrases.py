"""Positional inverted index over a corpus, and the search for benchmark passages in it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint, pack, prepare, unpack
from tarn.llm.words import ALPHANUMERIC, hash_runs, hash_words, hashed

INDEX = "ids array<long>, bounds binary, terms binary, ends binary, places binary"
#: Benchmark words searched for at once; a larger benchmark takes several rounds over the index.
BLOCK_WORDS = 1_000_000
_PLACE = np.uint64(32)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of every word of ``docs``: a row for each slice of documents, with sorted terms and their places.

    Words are runs of digits, ASCII letters (in lower case) and characters beyond ASCII.  Each slice is
    complete in itself, so a search needs no shuffle, and a term in every document stays spread out.
    ``slice`` numbers the rows; store the index before searching it more than once, so that the numbers stay.
    """
    docs = prepare(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashed(batches, ALPHANUMERIC):
            order = np.argsort(part.words)
            terms, first = np.unique(part.words[order], return_index=True)
            # places ascend within a term: the order of equal terms is restored by sorting (term, place) together
            rank = np.repeat(np.arange(len(terms), dtype=np.uint64), np.diff(np.append(first, len(order))))
            places = np.sort((rank << _PLACE) | order.astype(np.uint64)).astype(np.uint32)
            ends = np.append(first[1:], len(order)).astype(np.uint32)
            row = [[part.rows["id"].to_pylist()], [pack(part.bounds.astype(np.uint32))], [pack(terms)], [pack(ends)], [pack(places)]]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.list_(pa.int64())), *(pa.array(x, pa.binary()) for x in row[1:])], names=["ids", "bounds", "terms", "ends", "places"])

    return docs.mapInArrow(index, INDEX).withColumn("slice", F.monotonically_increasing_id())


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of one length as rows of term hashes; ``items[ends[i - 1]:ends[i]]`` hold phrase i."""

    terms: np.ndarray
    items: np.ndarray
    ends: np.ndarray

    def holders(self, row: int) -> list[int]:
        return self.items[self.ends[row - 1] if row else 0:self.ends[row]].tolist()


def phrases(items: list[bytes], length: int) -> list[Phrases]:
    """All runs of ``length`` words of the items; an item with fewer words is one phrase."""
    words = [hash_words(np.frombuffer(item, np.uint8), ALPHANUMERIC)[0] for item in items]
    sizes = np.array([len(w) for w in words], np.int64)
    found = []
    for n in np.unique(np.minimum(sizes, length)).tolist():
        if not n:
            continue
        own = np.flatnonzero(np.minimum(sizes, length) == n)
        joined, count = np.concatenate([words[k] for k in own]), sizes[own] - n + 1
        at = np.arange(count.sum()) + np.repeat(np.arange(len(own)) * (n - 1), count)
        paths, holder = hash_runs(joined, n)[at], np.repeat(own, count)
        order = np.lexsort((holder, paths))
        paths, holder, at = paths[order], holder[order], at[order]
        new = np.append(True, paths[1:] != paths[:-1])
        once = new | np.append(True, holder[1:] != holder[:-1])
        ends = np.append(np.flatnonzero(new[once])[1:], once.sum())
        found.append(Phrases(joined[at[new][:, None] + np.arange(n)], holder[once].astype(np.int32), ends))
    return found


class Postings:
    """One row of the index, opened for search."""

    def __init__(self, bounds: bytes, terms: bytes, ends: bytes, places: bytes):
        self.bounds, self.terms, places = unpack(bounds, np.uint32).astype(np.int64), unpack(terms, np.uint64), unpack(places, np.uint32)
        self.ends = np.append(0, unpack(ends, np.uint32).astype(np.int64))
        self.places = places.astype(np.int64)
        rank = np.repeat(np.arange(len(self.terms), dtype=np.uint64), np.diff(self.ends))
        self.keys = (rank << _PLACE) | places.astype(np.uint64)

    def ranks(self, terms: np.ndarray) -> np.ndarray:
        """Rank of each term, -1 where it doesn't occur."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(terms.shape, -1)

    def has(self, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each term stands at its place."""
        key = (ranks.astype(np.uint64) << _PLACE) | np.maximum(places, 0).astype(np.uint64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return (self.keys[at] == key) & (places >= 0)

    def spread_out(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of the given terms, with the index of the term in ``ranks``."""
        counts = self.ends[ranks + 1] - self.ends[ranks]
        which = np.repeat(np.arange(len(ranks)), counts)
        within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.places[self.ends[ranks][which] + within], which

    def exact(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place and row of each occurrence of the phrases in ``terms``, inside one document.

        The places of a phrase's rarest term are moved by its offset; then the lists of the other
        terms, from rare to frequent, are intersected with them.
        """
        ranks = self.ranks(terms)
        alive = np.flatnonzero((ranks >= 0).all(1))
        ranks = ranks[alive]
        if not len(alive):
            return np.zeros(0, np.int64), alive
        order = np.argsort(self.ends[ranks + 1] - self.ends[ranks], axis=1, kind="stable")
        every = np.arange(len(ranks))
        places, which = self.spread_out(ranks[every, order[:, 0]])
        starts = places - order[which, 0]
        for k in range(1, terms.shape[1]):
            offset = order[which, k]
            same = self.has(ranks[which, offset], starts + offset)
            starts, which = starts[same], which[same]
        doc = np.searchsorted(self.bounds, starts, "right")
        inside = (starts >= 0) & (starts + terms.shape[1] <= self.bounds[np.minimum(doc, len(self.bounds) - 1)])
        return starts[inside], alive[which[inside]]

    def near(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and row where all terms of a row stand within ``slop`` words of its rarest term, in any order."""
        ranks = self.ranks(terms)
        alive = np.flatnonzero((ranks >= 0).all(1))
        ranks = ranks[alive]
        if not len(alive):
            return np.zeros(0, np.int64), alive
        order = np.argsort(self.ends[ranks + 1] - self.ends[ranks], axis=1, kind="stable")
        places, which = self.spread_out(ranks[np.arange(len(ranks)), order[:, 0]])
        doc = np.searchsorted(self.bounds, places, "right")
        for k in range(1, terms.shape[1]):
            low = np.maximum(places - slop, self.bounds[doc - 1])
            high = np.minimum(places + slop, self.bounds[doc] - 1)
            rank = ranks[which, order[which, k]].astype(np.uint64) << _PLACE
            same = np.searchsorted(self.keys, rank | low.astype(np.uint64)) < np.searchsorted(self.keys, rank | high.astype(np.uint64), "right")
            places, which, doc = places[same], which[same], doc[same]
        return places, alive[which]


def find_phrases(index: DataFrame, items: list[tuple[str, bytes]], length: int = 10, slop: int | None = None) -> DataFrame:
    """Per indexed document: its slice and place there, id, n_words, the words that passages of ``items`` cover, and the items found.

    ``items``: (name, text) of one block of the benchmark.  A passage is ``length`` words in a row, or a
    whole shorter item.  With ``slop``, ``near`` lists the items of which some passage has all its words
    within that many words of its rarest one, in any order.
    """
    names = [name for name, _ in items]
    wanted = index.sparkSession.sparkContext.broadcast(phrases([text for _, text in items], length))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, *packed in zip(*(batch[c].to_pylist() for c in ("slice", "ids", "bounds", "terms", "ends", "places"))):
                postings = Postings(*packed)
                edge = np.zeros(postings.bounds[-1] + 1, np.int64)
                items_of: list[set[int]] = [set() for _ in ids]
                near_of: list[set[int]] = [set() for _ in ids]
                for group in wanted.value:
                    starts, row = postings.exact(group.terms)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + group.terms.shape[1], -1)
                    hits = [(items_of, starts, row)]
                    if slop is not None:
                        hits.append((near_of, *postings.near(group.terms, slop)))
                    for found, places, row in hits:
                        doc = np.searchsorted(postings.bounds, places, "right") - 1
                        for d, r in set(zip(doc.tolist(), row.tolist())):
                            found[d].update(group.holders(r))
                covered = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
                cut = np.searchsorted(covered, postings.bounds)
                words = [(covered[a:b] - first).tolist() for a, b, first in zip(cut[:-1], cut[1:], postings.bounds)]
                named = [[sorted({names[i] for i in x}) for x in found] for found in (items_of, near_of)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(ids), pa.int64()), pa.array(range(len(ids)), pa.int32()), pa.array(ids, pa.int64()), pa.array(np.diff(postings.bounds), pa.int64()), pa.array(words, pa.list_(pa.int32())), *(pa.array(x, pa.list_(pa.string())) for x in named)],
                    names=["slice", "place", "id", "n_words", "hit", "items", "near"])

    return index.mapInArrow(search, "slice long, place int, id long, n_words long, hit array<int>, items array<string>, near array<string>")


def blocks(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = BLOCK_WORDS) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of bounded size, fetched one partition at a time."""
    block, held = [], 0
    for name, value in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).toLocalIterator():
        block.append((name, (value or "").encode("utf-8")))
        held += len(block[-1][1]) // 4
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, slop: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near.

    A word is hit when an occurrence of a benchmark passage covers it.  Null and empty texts have no words;
    null and empty items match nothing; a null item id counts as the empty name, and items of one name
    count once.  Rows that repeat a doc_id, or have none, are judged one by one.
    """
    def names_digest(names):
        return F.sha2(F.array_join(F.array_sort(names), ","), 256)

    index = checkpoint(build_index(docs))
    found = [find_phrases(index, block, length, slop) for block in blocks(benchmark)] or [find_phrases(index, [], length, slop)]
    result = found[0]
    if len(found) > 1:
        for more in found[1:]:
            result = result.unionByName(more)
        merged = {c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit", "items", "near")}
        result = result.groupBy("slice", "place").agg(F.max("id").alias("id"), F.max("n_words").alias("n_words"), *merged.values())
    n_hit = F.size("hit").cast("long")
    return result.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        names_digest(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))
