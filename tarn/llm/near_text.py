"""Near-duplicate documents by the similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.groups import components, local_roots, sorted_groups, split_groups
from tarn.llm.store import checkpoint, pack, prepare, unpack
from tarn.llm.words import LOWER, Texts, hash_runs, hashed, mix

WORDS = 5
#: Sets that are 80 % alike share no band with a chance of 7 in 100,000; at 85 %, of 1 in a million.
BANDS, BAND_ROWS = 24, 5
_LOW = np.uint64(0xFFFFFFFF)


def shingles(part: Texts, words: int = WORDS) -> list[np.ndarray]:
    """The distinct hashed runs of ``words`` words of each text; a shorter text is one run, an empty one has none."""
    at, hashes = part.runs(words)
    cut = np.searchsorted(at, part.bounds)
    out = []
    for i, n in enumerate(np.diff(part.bounds).tolist()):
        if 0 < n < words:
            out.append(hash_runs(part.words[part.bounds[i]:part.bounds[i + 1]], n))
        else:
            out.append(np.unique(hashes[cut[i]:cut[i + 1]]))
    return out


def sketch(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """``size`` coordinates per set; two sets agree in each with the chance of their similarity.

    Each round hashes every element into one of ``size`` bins with a value, and the least value in a bin
    that no earlier round filled becomes its coordinate.  Most sets are done after a few rounds.  From round
    ``size`` on, round ``size + k`` puts all elements into bin k, so every coordinate of a set with any
    element is filled after ``2 * size`` rounds.
    """
    counts = np.array([len(x) for x in sets])
    out = np.full(len(sets) * size, np.iinfo(np.uint64).max, np.uint64)
    empty = np.ones((len(sets), size), bool)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets), dtype=np.uint64), counts)
    factors = np.random.default_rng(23).integers(1, 1 << 62, (2 * size, 2), dtype=np.uint64)
    for r in range(2 * size):
        missing = empty.any(1) if r < size else empty[:, r - size]
        keep = missing[owner.astype(np.int64)]
        if r < size and not keep.all():
            values, owner = values[keep], owner[keep]
            keep = slice(None)
        if not len(values):
            break
        hashes = mix(values[keep] * (factors[r, 0] | np.uint64(1)) + factors[r, 1])
        place = ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32) if r < size else np.uint64(r - size)
        best = np.sort(((owner[keep] * np.uint64(size) + place) << np.uint64(32)) | (hashes & _LOW))
        slot = (best >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        slot, best = slot[first], best[first]
        new = empty.ravel()[slot]
        out[slot[new]] = (best[new] & _LOW) | np.uint64(r << 32)
        empty.ravel()[slot[new]] = False
    return out.reshape(len(sets), size)


def band_keys(coordinates: np.ndarray, bands: int = BANDS) -> np.ndarray:
    rows = coordinates.shape[1] // bands
    factors = np.random.default_rng(29).integers(1, 1 << 62, rows, dtype=np.uint64) | np.uint64(1)
    joined = (coordinates.reshape(len(coordinates), bands, rows) * factors).sum(2, dtype=np.uint64)
    return mix(joined + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def describe(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashed(batches, LOWER):
            sets = shingles(part)
            whole = np.array([[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets], np.uint64)
            keys = band_keys(sketch(sets))
            bands = [k.tolist() if len(x) else [] for k, x in zip(keys.view(np.int64), sets)]
            yield pa.RecordBatch.from_arrays(
                [part.rows["doc_id"], pa.array([len(x) for x in sets], pa.int64()), _long(whole[:, 0].copy()), _long(whole[:, 1].copy()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "k1", "k2", "bands"])

    rows = prepare(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(x) for x in sets], np.int64)
    if len(sets) == 2:
        common = np.zeros((2, 2), np.int64)
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        values, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), n > 1
        number = np.cumsum(shared) - 1
        keep = shared[column]
        row, column = row[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float64)
        for first in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[a:b], column[a:b] - first] = 1
            common += part @ part.T
        common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    return linked


def confirmed(docs: DataFrame, groups: DataFrame, percent: int, doc_id: str, text: str) -> DataFrame:
    """Links (a, b) among the members of each group (id, component) of candidates, checked on full sets.

    All pairs of a group are decided, but only a link from each member to the first of its linked
    neighbourhood is returned.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashed(batches, LOWER):
            sets = [pack(x) if len(x) else None for x in shingles(part)]
            yield pa.RecordBatch.from_arrays([part.rows["id"], part.rows["component"], pa.array(sets, pa.binary())], names=["id", "component", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ("component", "low", "high")):
            ids = group["id"].to_numpy()
            if len(ids) > 1:
                roots = local_roots(linked_sets([unpack(x, np.uint64) for x in group["shingles"].to_pylist()], percent))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots])], names=["a", "b"])

    members = groups.join(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), "id")
    sets = members.select("id", "component", "text").mapInArrow(cut, "id long, component long, shingles binary").where("shingles is not null")
    keys = ["component", "low", "high"]
    return split_groups(checkpoint(sets), ["component"], "id").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts are compared by their distinct runs of five words, A-Z as a-z; a shorter text is one run.  Texts
    with 100 * intersection >= percent * union are linked, and a component keeps its smallest doc_id.
    Equal sets are first reduced to one.  Sets that share a band of their sketches are candidates;
    their groups are then decided exactly.

    Null and empty texts are linked with nothing, and so are rows without a doc_id, which have no
    component and are kept.  Rows that repeat a doc_id count as one document: a link of one is a link of all.
    """
    rows = checkpoint(describe(docs, doc_id, text))
    usable = rows.where("doc_id is not null and n_shingles > 0")
    sets = checkpoint(usable.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "bands")).alias("s")).select("k1", "k2", F.col("s.doc_id").alias("id"), F.col("s.bands").alias("bands")))
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = checkpoint(banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most").select("band", "b"))
    groups = components(banded.join(shared, "band").select(F.col("id").alias("a"), "b"))
    linked = components(confirmed(docs, groups, percent, doc_id, text))
    names = sets.select("k1", "k2", "id").join(linked, "id", "left").select("k1", "k2", F.coalesce("component", "id").alias("component"))
    found = rows.select("doc_id", "n_shingles", "k1", "k2").join(checkpoint(names), ["k1", "k2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.least("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
