"""Groups of rows that are compared pair by pair, and connected components of the links found."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint

#: Members of a group that are compared in one place; larger groups are split.
BLOCK = 256
#: Links that one task ties.
TASK_LINKS = 100_000


def split_groups(members: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """``members`` with ``block``, ``low`` and ``high``: every two members of a group meet in one (low, high).

    A group of more than BLOCK members is dealt into blocks by the hash of ``member``; each block meets each
    other one.  Blocks grow with the root of the group, so that copies grow slower than pairs.
    """
    size = F.least(F.greatest(F.lit(BLOCK), 8 * F.sqrt("__n")), F.lit(8192))
    # checkpointed, so that Spark can split a key with very many rows in the join
    large = checkpoint(members.groupBy(*keys).agg(F.count("*").alias("__n")).where(F.col("__n") > BLOCK)
                       .select(*keys, F.ceil(F.col("__n") / size).cast("int").alias("__blocks")))
    dealt = members.join(large, list(keys), "left").withColumn("__blocks", F.coalesce("__blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("__blocks")).cast("int"))
    dealt = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    return dealt.select(*members.columns, "block", F.least("block", "__other").alias("low"), F.greatest("block", "__other").alias("high"))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The groups of equal ``keys`` (integers) in a partition that is sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        if held and (values[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        first = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*held, batch.slice(first, cut - first)])
            held, first = [], cut
        held.append(batch.slice(first))
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first index of each row's component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = np.zeros(len(linked), bool)
            new = np.array([i])
            while len(new):
                reached[new] = True
                new = np.flatnonzero(linked[new].any(0) & ~reached)
            root[reached] = i
    return root


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that links lead to.

    In turn, each id's larger and smaller neighbours are tied to its smallest one, until nothing changes;
    that takes a number of turns that grows with the logarithm of the longest path.  Minima are
    aggregated before they are shuffled, so an id with very many links does no harm.
    """
    def star(edges: DataFrame, parts: int) -> DataFrame:
        """``edges`` with the least b of each a as ``m``."""
        return edges.join(checkpoint(edges.groupBy("a").agg(F.min("b").alias("m")).coalesce(parts)), "a")

    def turn(edges: DataFrame, parts: int) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = star(both, parts).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        tied = star(checkpoint(larger.coalesce(parts)), parts)
        return checkpoint(tied.select("a", F.col("m").alias("b")).union(tied.where("b > m").select("b", "m")).distinct().coalesce(parts))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now = state(edges)
    while now[0]:
        # few links need few tasks, and each task of each turn leaves files
        parts = -(-now[0] // TASK_LINKS)
        edges, before = turn(edges.coalesce(parts), parts), now
        now = state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
