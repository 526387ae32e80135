"""Mixing sources to target weights by exact word budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint, prepare

#: Documents that share one range of a source's random keys.
RANGE_ROWS = 2_000
#: Tasks that a source's documents are dealt to when they meet its target.
SALTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: float = 3.0) -> DataFrame:
    """``sources`` (source, size, n) with the words to take from each as ``target``.

    Sources in code-point order, null last, take the weights in turn.  ``share`` of all words is dealt
    out by weight; a source gets at most ``most`` times its size, and what it can't take goes to the
    others by weight.  A common level L with target = min(most * size, L * weight) does just that:
    sorted by size over weight, the sources before some place are full, and L follows from the rest.  Of
    the places that leave nothing over, the first has the highest level.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    dealt = sources.withColumn("weight", weight).withColumn("cap", F.col("size") * float(most))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, every = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("size").over(every) * float(share) - full) / open_weight
    return (dealt.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every))
            .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
            .drop("level", "cap"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: float = 3.0,
                seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words the mix takes from each document: doc_id, size, source_size, target, taken.

    Each source is read in the order of a random key drawn from ``seed`` and doc_id, over and over, until
    its target is reached; the last document is cut at the exact budget.  So ``taken`` is a whole number
    of epochs times the size, plus the part of the last epoch that the budget still covers.  Keys are
    uniform, so equal ranges of them hold equal shares of a source: ranges are summed first, and the
    running sum within a range starts from the sum of those before it.  However large a source is, no
    task orders more than about RANGE_ROWS of its documents.

    Null and empty texts have size 0 and take nothing; null is a source of its own; a source without
    words has target 0.  Rows that repeat a doc_id are taken separately, in an order that their size
    decides.  An empty table gives no rows.
    """
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = checkpoint(prepare(docs.select(doc_id, text, source)).select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"), key.alias("key")))
    sources = targets(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")), weights, share, most)
    sources = checkpoint(sources.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), F.col("size").alias("source_size"), "target",
        F.ceil(F.col("n") / RANGE_ROWS).alias("ranges"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    placed = (rows.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int"))
              .join(sources, ["name", "salt"]).drop("salt")
              # the key's upper 31 bits, scaled to the number of ranges
              .withColumn("range", F.shiftright(F.shiftrightunsigned("key", 33) * F.col("ranges"), 31)))
    ranges = placed.groupBy("name", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("name", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("name", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("earlier") + F.sum("size").over(within) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.join(ranges, ["name", "range"]).withColumn("before", before).select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), taken.cast("long").alias("taken"))
