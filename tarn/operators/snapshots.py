"""Daily snapshots built from daily loads.

A *daily load* holds the rows of records that changed on a logical day
(``event_date``); a *daily snapshot* holds the full state of every record on a
day.  The operators here build snapshots either from all loads (full refresh)
or from yesterday's snapshot plus today's load (incremental), carry rows
forward, answer "as of" questions and replay a lookback window after a late
load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarn.operators.common import as_date, latest_per_key


def _date_last(df: DataFrame, date_col: str) -> DataFrame:
    return df.select(*[c for c in df.columns if c != date_col], date_col)


def snapshot_full(
    loads: DataFrame,
    run_date,
    key: str = "record_id",
    tiebreak: Sequence[str] = ("updated_at", "loaded_at"),
    date_col: str = "event_date",
) -> DataFrame:
    """Latest version of each key among loads on or before ``run_date``, re-dated.

    The latest version has the greatest ``date_col`` then the greatest
    ``tiebreak`` columns; exact repeats collapse to one row.  ``date_col`` is
    set to the run date and moved last.
    """
    d = as_date(run_date)
    upto = loads.where(F.col(date_col) <= F.lit(d))
    latest = latest_per_key(upto, [key], [date_col, *tiebreak])
    return _date_last(latest.withColumn(date_col, F.lit(d)), date_col)


def carry_forward(
    snapshot: DataFrame, today: DataFrame, run_date, key: str = "record_id", date_col: str = "event_date"
) -> DataFrame:
    """Yesterday's snapshot rows whose key is absent from today's load, re-dated.

    The absence test is an anti join on plain equality, so a NULL key in the
    load matches nothing and never hides other rows (unlike ``NOT IN``).
    """
    d = as_date(run_date)
    today_keys = today.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    carried = snapshot.join(today_keys, snapshot[key] == today_keys["__k"], "left_anti")
    return _date_last(carried.withColumn(date_col, F.lit(d)), date_col)


def snapshot_incremental(
    previous: DataFrame | None,
    loads: DataFrame,
    run_date,
    key: str = "record_id",
    date_col: str = "event_date",
) -> DataFrame:
    """Today's load plus the previous day's snapshot rows whose key did not change.

    Only the snapshot of exactly the previous day is carried; with no previous
    snapshot the result is today's load alone.  Columns are matched by name and
    ``date_col`` comes last.  Nothing is deleted.
    """
    d = as_date(run_date)
    today = _date_last(loads.where(F.col(date_col) == F.lit(d)), date_col)
    if previous is None:
        return today
    prev_day = previous.where(F.col(date_col) == F.lit(d - dt.timedelta(days=1)))
    return today.unionByName(carry_forward(prev_day, today, d, key, date_col))


def snapshot_as_of(snapshots: DataFrame, as_of, date_col: str = "event_date") -> DataFrame:
    """The stored snapshot with the greatest ``date_col`` on or before ``as_of``.

    The chosen date comes from a one-row aggregate joined back by broadcast,
    so only that snapshot's rows flow on.  An ``as_of`` before every stored
    snapshot gives no rows.
    """
    d = as_date(as_of)
    eligible = snapshots.where(F.col(date_col) <= F.lit(d))
    chosen = eligible.agg(F.max(date_col).alias("__d"))
    return eligible.join(F.broadcast(chosen), F.col(date_col) == F.col("__d"), "left_semi")


def _versions(loads: DataFrame, key: str, tiebreak: Sequence[str], date_col: str) -> DataFrame:
    """One version per key and day (the day's latest), with its validity end."""
    per_day = latest_per_key(loads, [key, date_col], list(tiebreak))
    w = Window.partitionBy(key).orderBy(date_col)
    return per_day.withColumn("__valid_to", F.lead(date_col).over(w))


def snapshots_on(
    loads: DataFrame,
    dates: Sequence,
    key: str = "record_id",
    tiebreak: Sequence[str] = ("updated_at", "loaded_at"),
    date_col: str = "event_date",
) -> DataFrame:
    """Full-refresh snapshots for several days in one pass.

    Each key's versions (the latest row per key and day) get a validity range
    ``[event_date, next event_date)``; a version is emitted once for every
    wanted day inside its range, by exploding the literal list of days
    filtered to that range.  No join is needed, and each version fans out to
    at most ``len(dates)`` rows.  Each snapshot equals ``snapshot_full`` for
    its day.
    """
    wanted = sorted({as_date(x) for x in dates})
    if not wanted:
        raise ValueError("at least one snapshot date is required")
    days = F.array(*[F.lit(x) for x in wanted])
    versions = _versions(loads.where(F.col(date_col) <= F.lit(wanted[-1])), key, tiebreak, date_col)
    in_range = F.filter(
        days,
        lambda d: (d >= F.col(date_col)) & (F.col("__valid_to").isNull() | (d < F.col("__valid_to"))),
    )
    out = versions.withColumn("__day", F.explode(in_range)).drop(date_col, "__valid_to")
    return _date_last(out.withColumnRenamed("__day", date_col), date_col)


def replay_lookback(
    loads: DataFrame,
    run_date,
    days: int = 3,
    key: str = "record_id",
    tiebreak: Sequence[str] = ("updated_at", "loaded_at"),
    date_col: str = "event_date",
) -> DataFrame:
    """Rebuild the last ``days`` snapshots up to ``run_date`` so a late load reaches each later day."""
    d = as_date(run_date)
    wanted = [d - dt.timedelta(days=i) for i in range(days - 1, -1, -1)]
    upto = loads.where(F.col(date_col) <= F.lit(d))
    return snapshots_on(upto, wanted, key, tiebreak, date_col)


def daily_changes(
    old: DataFrame, new: DataFrame, key: str = "record_id", status: str = "account_status", amount: str = "mrr"
) -> DataFrame:
    """Transitions between two snapshots: records per (old status, new status) and the amount delta."""
    o = old.select(F.col(key).alias("__k"), F.col(status).alias("old_status"), F.col(amount).alias("__old_amt"))
    n = new.select(F.col(key).alias("__k"), F.col(status).alias("new_status"), F.col(amount).alias("__new_amt"))
    j = o.join(n, "__k", "full_outer")
    delta = F.coalesce(F.col("__new_amt"), F.lit(0)) - F.coalesce(F.col("__old_amt"), F.lit(0))
    return j.groupBy("old_status", "new_status").agg(
        F.count(F.lit(1)).alias("records"), F.sum(delta).cast("decimal(18,2)").alias("mrr_delta")
    )


def version_history(loads: DataFrame, key: str = "record_id", tiebreak: Sequence[str] = ("updated_at", "loaded_at"),
                    date_col: str = "event_date",
                    values: Sequence[str] = ("account_status", "plan_code", "seats", "mrr", "updated_at")) -> DataFrame:
    """Versions per key (the latest row of each load day) with ``valid_from`` and ``valid_to`` (exclusive)."""
    v = _versions(loads, key, tiebreak, date_col)
    return v.select(key, F.col(date_col).alias("valid_from"), F.col("__valid_to").alias("valid_to"), *values)
