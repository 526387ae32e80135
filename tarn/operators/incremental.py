"""Incremental table maintenance: pick the new rows, shape them to the target, and write them.

Pure functions compute the table after a run as a DataFrame; the ``*_table``
writers apply the same change to a stored, date-partitioned Parquet table and
rewrite only the partitions the change touches.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.common import and_all, as_date, latest_per_key
from tarn.sources.files import (drop_partitions, in_partitions, list_data_files, overwrite_partitions, path_exists,
                                stage)

log = logging.getLogger(__name__)

POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def for_run_date(df: DataFrame, ts_col: str, run_date=None, date_col: str = "event_date") -> DataFrame:
    """Rows whose ``ts_col`` falls on the run date (UTC; today when not given), stamped with that date."""
    d = as_date(run_date) if run_date is not None else dt.datetime.now(dt.timezone.utc).date()
    return df.where(F.to_date(F.col(ts_col)) == F.lit(d)).withColumn(date_col, F.lit(d))


def high_water_mark(target: DataFrame, col: str):
    """The greatest non-NULL ``col`` of the target (None for an empty target)."""
    return target.agg(F.max(col)).first()[0]


def newer_than_target(source: DataFrame, target: DataFrame, col: str, inclusive: bool = False) -> DataFrame:
    """Source rows past the target's high-water mark (``>``; ``>=`` with ``inclusive``).

    The mark is one scalar, fetched once and applied as a literal so the filter
    reaches the Parquet scan (row groups below the mark are skipped).  An empty
    target passes every row; a NULL ``col`` never passes.
    """
    mark = high_water_mark(target, col)
    if mark is None:
        return source
    lit = F.lit(mark)
    return source.where(F.col(col) >= lit if inclusive else F.col(col) > lit)


def append(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target after an append: every target row plus every source row, no duplicate check."""
    return target.unionByName(source.select(*target.columns))


def align_to(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project by name into ``columns`` order; other columns are dropped."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def evolve_schema(target: DataFrame, source: DataFrame, on_schema_change: str = "ignore") -> DataFrame:
    """Combine an older target with new source rows under a schema-change policy.

    ``ignore`` keeps the target's columns; ``fail`` rejects any difference;
    ``append_new_columns`` adds source-only columns after the target's (NULL in
    old rows); ``sync_all_columns`` also drops target-only columns.
    """
    if on_schema_change not in POLICIES:
        raise ValueError(f"unknown policy {on_schema_change!r}")
    t_cols, s_cols = target.columns, source.columns
    new_cols = [c for c in s_cols if c not in t_cols]
    gone = [c for c in t_cols if c not in s_cols]
    if on_schema_change == "fail" and (new_cols or gone):
        raise ValueError(f"schema changed: new {new_cols}, removed {gone}")
    if on_schema_change in ("ignore", "fail"):
        cols = t_cols
    elif on_schema_change == "append_new_columns":
        cols = t_cols + new_cols
    else:
        cols = [c for c in t_cols if c in s_cols] + new_cols
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t = target.select(*[F.col(c) if c in t_cols else F.lit(None).cast(s_types[c]).alias(c) for c in cols])
    s = source.select(*[F.col(c) if c in s_cols else F.lit(None).cast(target.schema[c].dataType).alias(c)
                        for c in cols])
    return t.unionByName(s)


def _predicate(predicates: Sequence[Column | str] | Column | str) -> Column:
    if isinstance(predicates, (str, Column)):
        predicates = [predicates]
    preds = [p for p in predicates if not (isinstance(p, str) and not p.strip())]
    if not preds:
        raise ValueError("replace_where needs a predicate")
    return and_all(preds)


def check_inside(source: DataFrame, predicate: Column) -> None:
    """Reject source rows outside the predicate (one aggregate)."""
    outside = source.agg(F.count_if(~F.coalesce(predicate, F.lit(False)))).first()[0]
    if outside:
        raise ValueError(f"{outside} source rows fall outside the replace predicate")


def replace_where(target: DataFrame, source: DataFrame, predicates) -> DataFrame:
    """Target rows where the predicate is false or NULL, plus all source rows in target column order."""
    pred = _predicate(predicates)
    check_inside(source, pred)
    kept = target.where(~F.coalesce(pred, F.lit(False)))
    return kept.unionByName(align_to(source, target.columns))


def insert_overwrite(target: DataFrame, source: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Target rows of partitions absent from the source, plus all source rows."""
    parts = source.select(*[F.col(c).alias(f"__p_{c}") for c in partition_by]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in partition_by]
    kept = target.join(parts, cond, "left_anti")
    return kept.unionByName(align_to(source, target.columns))


def merge(target: DataFrame, source: DataFrame, key: Sequence[str] | str,
          order: Sequence[str | Column] | None = None) -> DataFrame:
    """Upsert: a source row replaces the target row with its key, or is inserted.

    A source with repeated keys needs ``order`` (the greatest wins); without
    it the repeat is an error.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if order:
        src = latest_per_key(source, keys, order)
    else:
        repeated = source.groupBy(*keys).count().where("count > 1").limit(1).count()
        if repeated:
            raise ValueError("source has repeated keys and no ordering column")
        src = source
    src_keys = src.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = [F.col(k) == F.col(f"__k_{k}") for k in keys]
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(align_to(src, target.columns))


# ---- stored-table writers -------------------------------------------------------------------


def _partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column (one per partition: bounded by the partition count)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def replace_where_table(spark: SparkSession, path: str, source: DataFrame, predicates,
                        partition_col: str = "event_date") -> dict:
    """Apply ``replace_where`` to the table at ``path``, rewriting only the partitions it touches.

    Touched partitions are those with a target row matching the predicate or
    a source row.  Their new content is staged first (it is computed from the
    files it replaces), written with dynamic overwrite, and a touched
    partition left without rows is dropped.
    """
    pred = _predicate(predicates)
    check_inside(source, pred)
    target = spark.read.parquet(path)
    hit = target.where(F.coalesce(pred, F.lit(False)))
    touched = set(_partition_values(hit, partition_col)) | set(_partition_values(source, partition_col))
    scope = target.where(in_partitions(partition_col, touched))
    new_rows = stage(replace_where(scope, source, pred), "replace_where")
    overwrite_partitions(new_rows, path, [partition_col])
    remaining = set(_partition_values(new_rows, partition_col))
    emptied = sorted(touched - remaining, key=str)
    drop_partitions(spark, path, target, partition_col, emptied)
    return {"touched": sorted(touched, key=str), "dropped": emptied}


def drop_expired_partitions(spark: SparkSession, path: str, cutoff, partition_col: str = "event_date") -> list:
    """Drop whole partitions dated before ``cutoff`` from the table at ``path``."""
    table = spark.read.parquet(path)
    expired = sorted(v for v in _partition_values(table, partition_col) if v is not None and v < as_date(cutoff))
    drop_partitions(spark, path, table, partition_col, expired)
    return expired


def file_count(spark: SparkSession, path: str) -> int:
    return len(list_data_files(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def materialize(spark: SparkSession, spec: dict, source: DataFrame, run_date, path: str,
                date_col: str = "event_date", full_refresh: bool = False, today=None) -> dict:
    """One refresh of an incremental model stored at ``path``, partitioned by ``date_col``.

    A missing table (or ``full_refresh``) gets a full build from every source
    row up to the run date; otherwise the run replaces exactly the run date's
    partition with the source rows of that date (the ``replace_where``
    strategy).  Rows are projected by name onto the model's fields, then the
    model's retention is applied by dropping expired partitions.
    """
    from tarn.operators import governance as gov

    d = as_date(run_date)
    columns = [f["name"] for f in spec["fields"]]
    if full_refresh or not table_exists(spark, path):
        rows = align_to(source.where(F.col(date_col) <= F.lit(d)), columns)
        rows.write.mode("overwrite").partitionBy(date_col).parquet(path)
        mode = "full"
    else:
        rows = align_to(source.where(F.col(date_col) == F.lit(d)), columns)
        replace_where_table(spark, path, rows, [F.col(date_col) == F.lit(d)], date_col)
        mode = "incremental"
    retention = spec.get("retention")
    cutoff = gov.retention_cutoff(retention, d) if d <= (today or dt.date.today()) else None
    expired = drop_expired_partitions(spark, path, cutoff, date_col) if cutoff else []
    return {"mode": mode, "expired": expired, "columns": columns}
