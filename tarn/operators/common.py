"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date`` or ``yyyy-MM-dd`` text; run dates are always typed."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_utc_timestamp(value) -> dt.datetime:
    """Accept a ``datetime`` or ISO text and return an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant."""
    ts = as_utc_timestamp(value)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's parallelism when it has fewer partitions than that.

    Used before CPU-heavy per-row stages (tokenizing, embedding, regex
    extraction): a large unsplittable input file would otherwise leave the
    whole stage to one task.  Inputs that are already well split pass
    through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Implemented as ``groupBy(keys).agg(max(struct(order..., row...)))`` rather
    than ``row_number()`` over a window: the aggregate is partial on the map
    side, so a key holding a large share of all rows is reduced to one row per
    map task before the shuffle instead of landing whole in one sort task.
    Remaining ties (equal order tuples) are broken by the row's own values,
    which makes the choice deterministic; for exact repeats it does not matter.
    """
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in cols],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (a partial ``min(struct)`` aggregate)."""
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)], *[F.col(c).alias(c) for c in cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols]).select(*df.columns)


def and_all(predicates: Sequence[Column | str]) -> Column:
    """Combine predicates with AND as Columns (never by pasting text)."""
    if not predicates:
        raise ValueError("at least one predicate is required")
    out = None
    for p in predicates:
        c = F.expr(p) if isinstance(p, str) else p
        out = c if out is None else (out & c)
    return out
