"""Passages that an earlier document already holds, found in suffix trees over words.

Each task builds the subtrees of one group of suffixes.  Passages that are alike have the same anchor: the
pair of words with the least hash among theirs.  So suffixes are grouped by the text from their anchor on, by as
many words of it as make the groups fit in memory, and neighbouring suffixes, which mostly share an anchor,
travel as one piece of text.  The internal nodes at the depth of interest hold the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint, pack, partitions, prepare, unpack
from tarn.llm.words import Texts, hash_runs, hash_words, hashed, mix

#: Suffixes that one task holds, and text bytes that one task cuts.
GROUP_SUFFIXES = 2_000_000
GROUP_BYTES = 48 << 20
#: Pieces of text in one row of a shuffle, at most.
ROW_PIECES = 1 << 16
#: Bits that tell prefixes of one word and of two words apart.
PREFIX_BITS = (12, 16)
NO_ID = (1 << 63) - 1


@dataclass
class Suffixes:
    """The suffixes of some texts that are at least ``length`` words long.

    ``at``: the first word; ``paths``: hash of the first ``length`` words; ``anchors``: where the least pair of
    them begins; ``prefixes``: numbers of one word and of two words from the anchor on.
    """

    at: np.ndarray
    paths: np.ndarray
    anchors: np.ndarray
    prefixes: list[np.ndarray]

    @classmethod
    def of(cls, part: Texts, length: int) -> Suffixes:
        at, paths = part.runs(length)
        width = min(2, length)
        pairs = hash_runs(part.words, width)
        least, anchors = pairs[at], at.copy()
        for k in range(1, length - width + 1):
            here = pairs[at + k]
            less = here < least
            least[less], anchors[less] = here[less], at[less] + k
        prefixes = [(mix(x) >> np.uint64(64 - bits)).astype(np.int64) for x, bits in zip((part.words[anchors], least), PREFIX_BITS)]
        return cls(at, paths, anchors, prefixes)


@dataclass(frozen=True)
class Groups:
    """Where the suffixes with each prefix, read from their anchor on, go.

    A prefix of one word is enough where few suffixes have it; a more common one is extended by the next
    word, and one that is still too common by the whole path down to the depth of interest.
    """

    count: int
    one: np.ndarray
    two: np.ndarray
    parts: np.ndarray

    @classmethod
    def plan(cls, one: np.ndarray, two: np.ndarray, size: int) -> Groups:
        short = one <= size
        first = np.where(short, np.cumsum(np.where(short, one, 0)) // size, -1)
        offset = int(first.max(initial=-1)) + 1
        parts = np.maximum(1, -(-two // size))
        small = parts == 1
        packed = np.cumsum(np.where(small, two, 0)) // size + offset
        offset = int(packed.max()) + 1
        wide = np.cumsum(np.where(small, 0, parts)) - parts + offset
        return cls(offset + int(parts[~small].sum()), first, np.where(small, packed, wide), parts)

    def of(self, suffixes: Suffixes) -> np.ndarray:
        one, two = suffixes.prefixes
        extended = self.two[two] + (suffixes.paths % self.parts[two].astype(np.uint64)).astype(np.int64)
        return np.where(self.one[one] >= 0, self.one[one], extended)


def plan_groups(texts: DataFrame, length: int) -> tuple[Groups, int]:
    """Groups of bounded size from the prefix counts of all suffixes, and the bytes of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, size = [np.zeros(1 << bits, np.int64) for bits in PREFIX_BITS], 0
        for part in hashed(batches):
            size += len(part.data)
            for total, prefix in zip(totals, Suffixes.of(part, length).prefixes):
                total += np.bincount(prefix, minlength=len(total))
        place = np.concatenate([np.flatnonzero(t) + (i << 32) for i, t in enumerate(totals)] + [np.array([2 << 32])])
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.concatenate([*(t[t > 0] for t in totals), [size]]))], names=["place", "n"])

    totals = [np.zeros(1 << bits, np.int64) for bits in PREFIX_BITS] + [np.zeros(1, np.int64)]
    # at most one row for each prefix number
    for place, n in texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place >> 32][place & 0xFFFFFFFF] = n
    each = -(-int(totals[0].sum()) // partitions(texts.sparkSession, int(totals[0].sum()), GROUP_SUFFIXES))
    return Groups.plan(totals[0], totals[1], max(each, 1)), int(totals[2][0])


def deep_leaves(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the suffixes that begin ``at`` share their first ``length`` words with another, and their node.

    The suffix tree is built from the root down: at each depth, the suffixes below a node are sorted by their
    next word, which splits the node.  A suffix alone on its edge is a leaf that holds no repeat, and needs no
    further look.  Those left at the end hang below internal nodes; leaves of one node are neighbours.
    """
    numbers = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    leaves, nodes = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for depth in range(length):
        if not len(leaves):
            break
        edges = nodes << np.uint64(32) | numbers[at[leaves] + depth]
        order = np.argsort(edges)
        edges = edges[order]
        new = np.append(True, edges[1:] != edges[:-1])
        shared = ~(new & np.append(new[1:], True))
        leaves, nodes = leaves[order[shared]], np.cumsum(new[shared]).astype(np.uint64)
    return leaves, nodes


def _later(words: np.ndarray, at: np.ndarray, length: int, ids: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``length`` words with one of a smaller id."""
    leaves, nodes = deep_leaves(words, at, length)
    if not len(leaves):
        return leaves
    first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    least = np.repeat(np.minimum.reduceat(ids[leaves], first), np.diff(np.append(first, len(leaves))))
    return leaves[ids[leaves] > least]


def _bucket(rows, count: int):
    """The same for a numpy array and a Spark column."""
    return (rows ^ (rows >> 17)) % count if isinstance(rows, np.ndarray) else F.pmod(rows.bitwiseXOR(F.shiftright(rows, 17)), F.lit(count))


def numbered(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """id, row, text: the id orders the documents, and ``row`` is a number that no two rows share.

    Unique ids serve as row numbers themselves; otherwise the numbers are stored with the texts, so that
    every later pass sees the same ones.
    """
    ids = F.col(doc_id).cast("long")
    n, distinct = docs.select(ids.alias("id")).agg(F.count(F.lit(1)), F.count_distinct("id")).first()
    ids = F.coalesce(ids, F.lit(NO_ID)).alias("id")
    if n == distinct:
        return prepare(docs.select(ids, ids.alias("row"), F.col(text).alias("text")))
    return checkpoint(prepare(docs.select(ids, F.col(text).alias("text"))).select("id", F.monotonically_increasing_id().alias("row"), "text"))


def repeated_places(texts: DataFrame, length: int, groups: Groups, buckets: int) -> DataFrame:
    """Where in which document (row) a passage of ``length`` words starts that also starts in one with a smaller id.

    A slice of documents first decides among its own suffixes and sends on only the first of equal ones,
    so that a passage in very many documents reaches its group once per slice.
    """
    def send(groups: np.ndarray, **columns: np.ndarray) -> Iterator[tuple[np.ndarray, dict]]:
        order = np.argsort(groups, kind="stable")
        cuts = np.flatnonzero((np.diff(groups[order], prepend=-1) != 0) | (np.arange(len(order)) % ROW_PIECES == 0))
        for some in np.split(order, cuts[1:]) if len(order) else ():
            yield some, {"group": int(groups[some[0]])} | {name: pack(values[some]) for name, values in columns.items()}

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashed(batches):
            found = Suffixes.of(part, length)
            at = found.at
            text = np.searchsorted(part.bounds, at, "right") - 1
            ids, rows = (part.rows[c].to_numpy()[text] for c in ("id", "row"))
            places, group = (at - part.bounds[text]).astype(np.uint32), groups.of(found)
            decided = np.zeros(len(at), bool)
            decided[_later(part.words, at, length, ids)] = True
            # as a distance from the id a row number takes no room where ids are unique
            for _, row in send(group[decided], ids=ids[decided], rows=(rows - ids)[decided], places=places[decided]):
                yield pa.RecordBatch.from_pylist([row], schema)
            left = np.flatnonzero(~decided)
            cuts = np.flatnonzero((np.diff(at[left], prepend=-2) != 1) | (np.diff(found.anchors[left], prepend=-1) != 0) | (np.diff(group[left], prepend=-1) != 0))
            first, last = left[cuts], left[np.append(cuts[1:], len(left))[:len(cuts)] - 1]
            begin, end = part.starts[at[first]], part.ends[at[last] + length - 1]
            sizes = (at[last] - at[first] + length).astype(np.uint32)
            for some, row in send(group[first], ids=ids[first], rows=(rows - ids)[first], places=places[first], sizes=sizes):
                pieces = b"\n".join([part.data[a:b] for a, b in zip(begin[some].tolist(), end[some].tolist())])
                yield pa.RecordBatch.from_pylist([row | {"pieces": pack(np.frombuffer(pieces, np.uint8))}], schema)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["pieces"] is None:
                    yield from deal(unpack(row["ids"], np.int64) + unpack(row["rows"], np.int64), unpack(row["places"], np.uint32))
                else:
                    held.setdefault(row["group"], []).append(row)
        while held:
            parts = held.popitem()[1]
            words = np.concatenate([hash_words(unpack(x.pop("pieces"), np.uint8))[0] for x in parts])
            ids, rows, places, sizes = (np.concatenate([unpack(x[c], kind) for x in parts]) for c, kind in (("ids", np.int64), ("rows", np.int64), ("places", np.uint32), ("sizes", np.uint32)))
            # a piece of n words holds the suffixes of its first n - length + 1
            starts, count = np.cumsum(sizes, dtype=np.int64) - sizes, sizes.astype(np.int64) - length + 1
            piece = np.repeat(np.arange(len(sizes)), count)
            within = np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
            later = _later(words, starts[piece] + within, length, ids[piece])
            piece, within = piece[later], within[later]
            order = np.lexsort((within, piece))
            piece, within = piece[order], within[order]
            yield from deal(ids[piece] + rows[piece], places[piece] + within.astype(np.uint32))

    def deal(rows: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket = _bucket(rows, buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        if len(cuts):
            some = np.split(order, cuts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[order[cuts]].astype(np.int64)), pa.array([pack(rows[x]) for x in some], pa.binary()), pa.array([pack(places[x]) for x in some], pa.binary())], names=["bucket", "rows", "places"])

    schema = pa.schema([("group", pa.int32()), *((c, pa.binary()) for c in ("ids", "rows", "places", "sizes", "pieces"))])
    sent = texts.mapInArrow(suffixes, "group int, ids binary, rows binary, places binary, sizes binary, pieces binary")
    return sent.repartition(groups.count, "group").mapInArrow(decide, "bucket long, rows binary, places binary")


def remove_repeats(docs: DataFrame, length: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, removed, text.

    Words stand between ASCII white space.  A passage of ``length`` words that also starts in a document
    with a smaller doc_id is removed, judged on the input as it is; ``removed`` holds the maximal runs of
    removed words as (start, end), and ``text`` the other words, joined by single spaces.

    Null and empty texts have no words and an empty text.  A row without a doc_id comes after all others.
    Rows that repeat a doc_id, or have none, don't remove each other's passages, and each is cut at its own places.
    """
    texts = numbered(docs, doc_id, text)
    groups, size = plan_groups(texts, length)
    buckets = partitions(docs.sparkSession, size, GROUP_BYTES) | 1

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] + [unpack(x, np.int64) for x in right["rows"].to_pylist()]
        starts = [np.zeros(0, np.uint32)] + [unpack(x, np.uint32) for x in right["places"].to_pylist()]
        found, starts = np.concatenate(found), np.concatenate(starts).astype(np.int64)
        order = np.argsort(found, kind="stable")
        found, starts = found[order], starts[order]
        rows = left["row"].to_numpy()
        first, last = np.searchsorted(found, rows), np.searchsorted(found, rows, "right")
        counts, spans, kept = [], [], []
        for a, b, value in zip(first.tolist(), last.tolist(), left["text"].cast(pa.binary()).to_pylist()):
            words = (value or b"").split()
            counts.append(len(words))
            runs = []
            if a < b:
                edge = np.zeros(len(words) + length + 1, np.int32)
                here = np.unique(starts[a:b])
                here = here[here + length <= len(words)]
                edge[here] += 1
                edge[here + length] -= 1
                gone = np.cumsum(edge)[:len(words)] > 0
                runs = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
                words = compress(words, (~gone).tolist())
            spans.append([{"start": x, "end": y} for x, y in runs])
            kept.append(b" ".join(words))
        return pa.table([left["id"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "removed", "text"])

    places = repeated_places(texts, length, groups, buckets)
    # as many partitions as buckets, whatever the session's setting, so that tasks stay small
    bucketed = texts.withColumn("bucket", _bucket(F.col("row"), buckets)).repartition(buckets, "bucket")
    done = bucketed.groupBy("bucket").cogroup(places.repartition(buckets, "bucket").groupBy("bucket")).applyInArrow(cut, "id long, n_words long, removed array<struct<start: int, end: int>>, text string")
    return done.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_words", "removed", "text")
