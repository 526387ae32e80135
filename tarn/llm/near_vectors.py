"""Near-duplicate vectors by cosine, found with random hyperplanes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.groups import components, local_roots, sorted_groups, split_groups
from tarn.llm.store import checkpoint, prepare

#: Other vectors that share a bucket by chance, about.
BUCKET = 32
#: Chance that a pair just at the least cosine shares a bucket.
RECALL = 0.999


def tables_for(n: int, least: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a table's keys and number of tables for ``n`` vectors.

    Two vectors lie on the same side of a random plane with chance 1 - angle / pi.  More vectors take longer
    keys, and these take more tables for the same recall.
    """
    bits = min(62, max(4, round(math.log2(max(n, 1) / BUCKET + 1))))
    same = (1 - math.acos(least) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def near_vectors(vectors: DataFrame, least: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding", seed: int = 31) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Vectors whose cosine, in double precision, is at least ``least`` are linked.  Equal vectors are reduced
    to one with a count.  The signs of its products with random planes put a vector into a bucket of each
    table; all pairs in a bucket are compared, and a pair counts in the first table where it meets.
    Buckets of any size are compared whole, split over several tasks.

    Vectors that are null, zero, or hold null or non-finite numbers have no links; vectors of different
    lengths are not linked.  A row without a vec_id has no links and no component and is kept.  Rows that
    repeat a vec_id are separate vectors for ``n_links`` and share a component.
    """
    spark = vectors.sparkSession
    rows = prepare(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v")))
    wrong = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("v", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & ~wrong & some, F.lit(False))
    rows = checkpoint(rows.select("vec_id", F.when(usable, F.col("v")).alias("v")).select(
        "vec_id", "v", F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(seed), "v").alias("k2")))
    distinct = checkpoint(rows.where("v is not null").groupBy("k1", "k2").agg(F.min(F.struct("vec_id", "v")).alias("s"), F.count("*").alias("copies"))
                          .select("k1", "k2", F.col("s.vec_id").alias("id"), F.col("s.v").alias("v"), "copies"))
    bits, tables = tables_for(distinct.count(), least)

    stored = distinct.schema["v"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            keys = []
            for v in batch["v"].to_pylist():
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * bits, len(v)))
                keys.append(((planes[len(v)] @ np.array(v) > 0).reshape(tables, bits) @ weights).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=["id", "v", "copies", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ("table", "key", "width", "low", "high")):
            if group.num_rows < 2:
                continue
            ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
            v = group["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            v = v / np.abs(v).max(1, keepdims=True)
            v /= np.sqrt((v * v).sum(1, keepdims=True))
            linked = v @ v.T >= least
            np.fill_diagonal(linked, False)
            if block.min() != block.max():
                linked &= block[:, None] != block
            elif group["low"][0] != group["high"][0]:
                continue
            some = np.flatnonzero(linked.any(1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            keys = np.array(group["keys"].take(pa.array(some)).to_pylist())[:, :group["table"][0].as_py()]
            new = linked.copy()
            for column in keys.T:  # pairs that met in an earlier table are counted there
                new &= column[:, None] != column
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[some][local_roots(linked)]), pa.array(new @ copies[some])], names=["a", "b", "n"])

    signed = checkpoint(distinct.select("id", "v", "copies").mapInArrow(sign, f"id long, v {stored}, copies long, keys array<long>"))
    bucketed = signed.select("*", F.size("v").alias("width"), F.posexplode("keys").alias("table", "key"))
    where = ["table", "key", "width"]
    meeting = split_groups(bucketed, where, "id")
    keys = [*where, "low", "high"]
    links = checkpoint(meeting.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = (distinct.select("k1", "k2", "id", "copies").join(counts, "id", "left").join(components(links.select("a", "b")), "id", "left")
             .select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    found = rows.select("vec_id", (F.col("v").isNotNull()).alias("usable"), "k1", "k2").join(checkpoint(named), ["k1", "k2"], "left")
    return found.select(
        "vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
