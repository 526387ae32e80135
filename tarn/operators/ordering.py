"""Order-dependent scans that stay balanced when one key holds a large share of the rows.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, and a running value over a global order sends every row to one
task.  The scans here instead

1. range-partition the rows on ``(key, order...)`` (Spark samples the
   bounds, so a hot key is spread over many partitions) and sort within each
   partition,
2. compute the scan locally per partition with vectorized pandas over Arrow
   batches, and stage the result in the shared checkpoint folder,
3. fix the partition boundaries from a table with one row per partition
   (its size is bounded by the partition count, so it is safe to collect and
   broadcast).

Only a key that spans partitions needs a fix, and at most one key starts each
partition, so the fix table has at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarn.sources.files import stage


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _local_rank(key: str, prev_col: str | None):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry_key, carry_n, carry_prev, idx0, have = None, 0, None, 0, False
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[key]
            # runs of equal keys are contiguous because rows are sorted by key
            new_run = k.ne(k.shift()) | (k.isna() != k.shift().isna())
            new_run.iloc[0] = True
            run_id = new_run.cumsum()
            rank = pdf.groupby(run_id).cumcount() + 1
            first_key = k.iloc[0]
            same = have and ((pd.isna(first_key) and pd.isna(carry_key)) or first_key == carry_key)
            first_run = run_id == 1
            if same:
                rank = rank.where(~first_run, rank + carry_n)
            out = pdf.copy()
            out["__rank_local"] = rank.astype("int64")
            out["__pid"] = pid
            out["__idx"] = range(idx0, idx0 + len(pdf))
            if prev_col is not None:
                prev = pdf[prev_col].shift()
                prev = prev.where(~new_run, None)
                if same:
                    prev.iloc[0] = carry_prev
                out["__prev_local"] = prev
            idx0 += len(pdf)
            last_key = k.iloc[-1]
            last_run = run_id == run_id.iloc[-1]
            carry_n = int(rank[last_run].iloc[-1])
            carry_key, have = last_key, True
            if prev_col is not None:
                carry_prev = pdf[prev_col].iloc[-1]
            yield out

    return run


def rank_within_key(df: DataFrame, key: str, order: Sequence[str], carry_prev: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Add ``__rank``: 1-based position of each row within its key by ``order`` (a total order).

    With ``carry_prev`` also add ``__prev_<col>``: that column's value on the
    previous row of the same key (NULL on the first).
    """
    n = _partitions(df, partitions)
    # range bounds are sampled from the input, so materialize it once rather than computing it twice
    df = stage(df, "rank_input")
    laid = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).sortWithinPartitions(key, *order)
    fields = list(df.schema.fields) + [StructField("__rank_local", LongType()), StructField("__pid", LongType()),
                                       StructField("__idx", LongType())]
    if carry_prev:
        fields.append(StructField("__prev_local", df.schema[carry_prev].dataType))
    local = stage(laid.mapInPandas(_local_rank(key, carry_prev), StructType(fields)), "rank_local")
    aggs = [F.min_by(key, "__idx").alias("first_key"), F.max_by(key, "__idx").alias("last_key"),
            F.max_by("__rank_local", "__idx").alias("last_rank")]
    if carry_prev:
        aggs.append(F.max_by(carry_prev, "__idx").alias("last_value"))
    stats = sorted(local.groupBy("__pid").agg(*aggs).collect(), key=lambda r: r["__pid"])
    fixes = []
    carry = None  # (key, rows so far, last value)
    for r in stats:
        if carry is not None and r["first_key"] == carry[0]:
            fixes.append((r["__pid"], r["first_key"], carry[1], carry[2]))
            if r["last_key"] == carry[0]:
                carry = (carry[0], carry[1] + r["last_rank"], r["last_value"] if carry_prev else None)
                continue
        carry = (r["last_key"], r["last_rank"], r["last_value"] if carry_prev else None)
    spark = df.sparkSession
    key_type = df.schema[key].dataType
    fix_fields = [StructField("__fpid", LongType()), StructField("__fkey", key_type),
                  StructField("__off", LongType()),
                  StructField("__cprev", df.schema[carry_prev].dataType if carry_prev else LongType())]
    fix = spark.createDataFrame(fixes, StructType(fix_fields))
    j = local.join(F.broadcast(fix), (local["__pid"] == fix["__fpid"]) & local[key].eqNullSafe(fix["__fkey"]), "left")
    cols = [F.col(c) for c in df.columns]
    cols.append((F.col("__rank_local") + F.coalesce(F.col("__off"), F.lit(0))).alias("__rank"))
    if carry_prev:
        prev = F.when((F.col("__rank_local") == 1) & F.col("__off").isNotNull(), F.col("__cprev")).otherwise(
            F.col("__prev_local"))
        cols.append(prev.alias(f"__prev_{carry_prev}"))
    return j.select(*cols)


def _local_prefix_max(col: str):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            s = pdf[col]
            running = s.cummax()
            before = running.shift()
            if best is not None:
                before.iloc[0] = best
                before = before.where(before.notna() & (before >= best), best) if len(before) else before
            out = pdf.copy()
            out["__prev_local"] = before
            out["__pid"] = pid
            m = s.max()
            best = m if best is None or (pd.notna(m) and m > best) else best
            yield out

    return run


def prefix_max_before(df: DataFrame, col: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``__prev_max``: the greatest ``col`` over rows strictly earlier in the global ``order``."""
    n = _partitions(df, partitions)
    df = stage(df, "prefix_input")
    laid = df.repartitionByRange(n, *[F.col(c) for c in order]).sortWithinPartitions(*order)
    fields = list(df.schema.fields) + [StructField("__prev_local", df.schema[col].dataType),
                                       StructField("__pid", LongType())]
    local = stage(laid.mapInPandas(_local_prefix_max(col), StructType(fields)), "prefix_local")
    stats = sorted(local.groupBy("__pid").agg(F.max(col).alias("m")).collect(), key=lambda r: r["__pid"])
    fixes, best = [], None
    for r in stats:
        if best is not None:
            fixes.append((r["__pid"], best))
        if r["m"] is not None and (best is None or r["m"] > best):
            best = r["m"]
    fix = df.sparkSession.createDataFrame(
        fixes, StructType([StructField("__fpid", LongType()), StructField("__before", df.schema[col].dataType)]))
    j = local.join(F.broadcast(fix), local["__pid"] == fix["__fpid"], "left")
    return j.select(*[F.col(c) for c in df.columns],
                    F.greatest(F.col("__prev_local"), F.col("__before")).alias("__prev_max"))


def _local_sessions(key: str, ts: str, gap_us: int):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry = None  # (key, last ts, session start) of the previous batch in this partition
        idx0 = 0
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[key]
            t = pdf[ts]
            tu = t.astype("int64") // 1000
            prev_k, prev_t = k.shift(), tu.shift()
            new = (k.ne(prev_k) | (k.isna() != prev_k.isna())) | ((tu - prev_t) > gap_us)
            if carry is not None:
                same = (pd.isna(k.iloc[0]) and pd.isna(carry[0])) or k.iloc[0] == carry[0]
                new.iloc[0] = not (same and tu.iloc[0] - carry[1] <= gap_us)
            else:
                new.iloc[0] = True
            start = t.where(new)
            if carry is not None and not new.iloc[0]:
                start.iloc[0] = carry[2]
            start = start.ffill()
            out = pdf.copy()
            out["__sess_local"] = start
            out["__pid"] = pid
            out["__idx"] = range(idx0, idx0 + len(pdf))
            idx0 += len(pdf)
            carry = (k.iloc[-1], int(tu.iloc[-1]), start.iloc[-1])
            yield out

    return run


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, partitions: int | None = None) -> DataFrame:
    """Add ``__session_start``: the first event time of the row's session within its key.

    A session ends where the gap to the key's previous event exceeds
    ``gap_seconds`` (events exactly that far apart share a session).  Rows are
    range-partitioned on (key, ts) so one key's rows spread over many tasks;
    sessions cut by a partition boundary are re-joined from a table of one
    row per partition.
    """
    gap_us = int(gap_seconds) * 1_000_000
    n = _partitions(df, partitions)
    df = stage(df, "session_input")
    laid = df.repartitionByRange(n, F.col(key), F.col(ts)).sortWithinPartitions(key, ts)
    ts_type = df.schema[ts].dataType
    fields = list(df.schema.fields) + [StructField("__sess_local", ts_type), StructField("__pid", LongType()),
                                       StructField("__idx", LongType())]
    local = stage(laid.mapInPandas(_local_sessions(key, ts, gap_us), StructType(fields)), "session_local")
    stats = sorted(local.groupBy("__pid").agg(
        F.min_by(key, "__idx").alias("first_key"), F.min_by(ts, "__idx").alias("first_ts"),
        F.min_by("__sess_local", "__idx").alias("first_start"),
        F.max_by(key, "__idx").alias("last_key"), F.max_by(ts, "__idx").alias("last_ts"),
        F.max_by("__sess_local", "__idx").alias("last_start")).collect(), key=lambda r: r["__pid"])
    fixes, carry = [], None  # carry: (key, last ts, session start)
    for r in stats:
        joined = (carry is not None and r["first_key"] == carry[0]
                  and (r["first_ts"] - carry[1]).total_seconds() * 1_000_000 <= gap_us)
        if joined:
            fixes.append((r["__pid"], r["first_key"], r["first_start"], carry[2]))
        whole = r["first_key"] == r["last_key"] and r["first_start"] == r["last_start"]
        start = carry[2] if joined and whole else r["last_start"]
        carry = (r["last_key"], r["last_ts"], start)
    fix = df.sparkSession.createDataFrame(fixes, StructType([
        StructField("__fpid", LongType()), StructField("__fkey", df.schema[key].dataType),
        StructField("__fstart", ts_type), StructField("__cstart", ts_type)]))
    cond = ((local["__pid"] == fix["__fpid"]) & local[key].eqNullSafe(fix["__fkey"])
            & (local["__sess_local"] == fix["__fstart"]))
    j = local.join(F.broadcast(fix), cond, "left")
    return j.select(*[F.col(c) for c in df.columns],
                    F.coalesce(F.col("__cstart"), F.col("__sess_local")).alias("__session_start"))
