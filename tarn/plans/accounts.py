"""Daily account snapshots from daily API loads (``daily_records``).

The first load holds every account; later loads hold changed or new ones.
These jobs build the daily snapshot table (full refresh or incremental),
carry unchanged accounts forward, read it "as of" a date, replay a lookback
window after a late load, publish blue/green behind checks, and report the
status transitions between two days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import quality, snapshots
from tarn.operators.common import ts_lit
from tarn.session import work_path
from tarn.sources.files import overwrite_partitions, stage
from tarn.sources.tables import load

RUN_DATE = dt.date(2026, 6, 15)
ACCOUNT_STATUSES = ["active", "trialing", "past_due", "canceled", "paused"]


def _loads(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "daily_records")


def _write_snapshot(df: DataFrame, path: str) -> DataFrame:
    overwrite_partitions(df, path, ["event_date"])
    return df.sparkSession.read.parquet(path).select(*df.columns)


def daily_snapshot_full_refresh(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Full refresh: the latest version of every account up to the run date, written as that day's partition."""
    snap = snapshots.snapshot_full(_loads(spark, root), run_date)
    path = work_path(spark, "account_snapshots")
    return _write_snapshot(snap, path).where(F.col("event_date") == F.lit(run_date))


DAILY_SNAPSHOT_FULL_REFRESH_SQL = """
SELECT record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at, DATE '2026-06-15' AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY record_id
                                    ORDER BY event_date DESC, updated_at DESC, loaded_at DESC) AS rn
      FROM daily_records WHERE event_date <= DATE '2026-06-15') t
WHERE rn = 1
"""


def daily_snapshot_incremental(spark: SparkSession, root: str, run_date=dt.date(2026, 6, 16)) -> DataFrame:
    """Incremental run: today's load plus yesterday's unchanged accounts, replacing today's partition."""
    loads = _loads(spark, root)
    d = dt.date.fromisoformat(str(run_date))
    path = work_path(spark, "account_snapshots")
    _write_snapshot(snapshots.snapshot_full(loads, d - dt.timedelta(days=1)), path)
    previous = spark.read.parquet(path)
    today = snapshots.snapshot_incremental(previous, loads, d)
    # the new partition is computed from the stored table, so stage it before replacing
    return _write_snapshot(stage(today, "account_increment"), path).where(F.col("event_date") == F.lit(d))


def _snapshot_sql(day: str) -> str:
    return f"""
SELECT record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at, DATE '{day}' AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY record_id
                                    ORDER BY event_date DESC, updated_at DESC, loaded_at DESC) AS rn
      FROM daily_records WHERE event_date <= DATE '{day}') t
WHERE rn = 1"""


DAILY_SNAPSHOT_INCREMENTAL_SQL = f"""
WITH prev AS ({_snapshot_sql('2026-06-15')}),
today AS (SELECT record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at, event_date
          FROM daily_records WHERE event_date = DATE '2026-06-16')
SELECT * FROM today
UNION ALL
SELECT record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at, DATE '2026-06-16'
FROM prev WHERE NOT EXISTS (SELECT 1 FROM today WHERE today.record_id = prev.record_id)
"""


def snapshot_carry_forward(spark: SparkSession, root: str, run_date=dt.date(2026, 6, 16)) -> DataFrame:
    """Yesterday's snapshot rows whose account is absent from today's load, re-dated to today."""
    loads = _loads(spark, root)
    d = dt.date.fromisoformat(str(run_date))
    prev = snapshots.snapshot_full(loads, d - dt.timedelta(days=1))
    today = loads.where(F.col("event_date") == F.lit(d))
    return snapshots.carry_forward(prev, today, d)


SNAPSHOT_CARRY_FORWARD_SQL = f"""
WITH prev AS ({_snapshot_sql('2026-06-15')})
SELECT record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at, DATE '2026-06-16' AS event_date
FROM prev WHERE NOT EXISTS (SELECT 1 FROM daily_records d
                            WHERE d.event_date = DATE '2026-06-16' AND d.record_id = prev.record_id)
"""


def load_dates(loads: DataFrame) -> list[dt.date]:
    """Distinct load days (one row per calendar day; small by construction)."""
    return sorted(r[0] for r in loads.select("event_date").distinct().collect())


def snapshot_as_of(spark: SparkSession, root: str, as_of=dt.date(2026, 6, 14)) -> DataFrame:
    """The account table as it stood on ``as_of``, from the stored daily snapshots.

    The stored snapshots (one per day with a load) are built in one pass and
    written partitioned by day; the read picks the latest day on or before
    ``as_of``.
    """
    loads = _loads(spark, root)
    days = load_dates(loads)
    path = work_path(spark, "account_snapshots")
    stored = _write_snapshot(snapshots.snapshots_on(loads, days), path)
    return snapshots.snapshot_as_of(stored, as_of)


SNAPSHOT_AS_OF_SQL = """
WITH chosen AS (SELECT max(event_date) AS d FROM daily_records WHERE event_date <= DATE '2026-06-14')
SELECT record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at, chosen.d AS event_date
FROM (SELECT r.*, row_number() OVER (PARTITION BY record_id
                                      ORDER BY event_date DESC, updated_at DESC, loaded_at DESC) AS rn
      FROM daily_records r, chosen WHERE r.event_date <= chosen.d) t, chosen
WHERE rn = 1
"""


def snapshot_lookback_replay(spark: SparkSession, root: str, run_date=dt.date(2026, 6, 22), days: int = 3) -> DataFrame:
    """Rebuild the last ``days`` snapshots so that a late load reaches every later day."""
    replay = snapshots.replay_lookback(_loads(spark, root), run_date, days)
    path = work_path(spark, "account_snapshots")
    out = _write_snapshot(replay, path)
    return out.select("event_date", *[c for c in out.columns if c != "event_date"])


SNAPSHOT_LOOKBACK_REPLAY_SQL = " UNION ALL ".join(
    f"SELECT event_date, record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at FROM ({_snapshot_sql(d)}) s{i}"
    for i, d in enumerate(["2026-06-20", "2026-06-21", "2026-06-22"])
)


def publish_if_valid(spark: SparkSession, root: str, live_date=dt.date(2026, 6, 13),
                     candidate_date=dt.date(2026, 6, 15), view: str = "accounts_published") -> DataFrame:
    """Blue/green publish of a snapshot.

    The live and the candidate snapshots are written to separate locations;
    the candidate is checked (key present and unique, status in the domain,
    at least one seat) and the published view is switched to it only when
    every check passes.  The result is what readers of the view see, with
    the outcome in ``passed``.
    """
    loads = _loads(spark, root)
    live_path = work_path(spark, "accounts_live")
    snapshots.snapshot_full(loads, live_date).write.mode("overwrite").parquet(live_path)
    spark.read.parquet(live_path).createOrReplaceTempView(view)
    cand_path = work_path(spark, "accounts_candidate")
    snapshots.snapshot_full(loads, candidate_date).write.mode("overwrite").parquet(cand_path)
    candidate = spark.read.parquet(cand_path)
    outcome = quality.run_checks(candidate, [
        quality.not_null_check("record_id"),
        quality.unique_check(["record_id"]),
        quality.accepted_values_check("account_status", ACCOUNT_STATUSES),
        quality.assertion_check(F.col("seats") >= 1),
    ])
    passed = all(outcome.values())
    if passed:
        candidate.createOrReplaceTempView(view)
    return spark.table(view).withColumn("passed", F.lit(passed))


def snapshot_daily_changes(spark: SparkSession, root: str, day=dt.date(2026, 6, 16)) -> DataFrame:
    """Accounts entering and changing status between the snapshots of ``day - 1`` and ``day``."""
    loads = _loads(spark, root)
    d = dt.date.fromisoformat(str(day))
    both = snapshots.snapshots_on(loads, [d - dt.timedelta(days=1), d])
    old = both.where(F.col("event_date") == F.lit(d - dt.timedelta(days=1)))
    new = both.where(F.col("event_date") == F.lit(d))
    return snapshots.daily_changes(old, new)


SNAPSHOT_DAILY_CHANGES_SQL = f"""
WITH s1 AS ({_snapshot_sql('2026-06-15')}), s2 AS ({_snapshot_sql('2026-06-16')})
SELECT s1.account_status AS old_status, s2.account_status AS new_status, count(*) AS records,
       CAST(sum(coalesce(s2.mrr, 0) - coalesce(s1.mrr, 0)) AS DECIMAL(18,2)) AS mrr_delta
FROM s1 FULL OUTER JOIN s2 ON s1.record_id = s2.record_id
GROUP BY 1, 2
"""


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Each account's versions with validity ranges [valid_from, valid_to): the slowly-changing form of the
    daily snapshots (one version per account and load day, the day's latest update)."""
    return snapshots.version_history(_loads(spark, root))


ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id, event_date ORDER BY updated_at DESC, loaded_at DESC,
         account_status DESC NULLS LAST, plan_code DESC NULLS LAST, seats DESC NULLS LAST, mrr DESC NULLS LAST) AS rn
  FROM daily_records) WHERE rn = 1)
SELECT record_id, event_date AS valid_from, lead(event_date) OVER (PARTITION BY record_id ORDER BY event_date) AS valid_to,
       account_status, plan_code, seats, mrr, updated_at
FROM v
"""


def nightly_run(spark: SparkSession, loads: DataFrame, path: str, run_date: dt.date, lookback: int = 3) -> None:
    """One nightly run: rebuild the last ``lookback`` snapshots in the stored table at ``path``; other dates stay.

    The run sees what has landed by the end of the day after ``run_date``.  It reads loads only, never the
    table, so a stopped or repeated run writes the same partitions again.
    """
    landed = loads.where(F.col("loaded_at") < ts_lit(run_date + dt.timedelta(days=2)))
    overwrite_partitions(snapshots.replay_lookback(landed, run_date, lookback), path, ["event_date"])


def nightly_snapshot_runs(spark: SparkSession, root: str, first=dt.date(2026, 6, 18), last=dt.date(2026, 6, 24)) -> DataFrame:
    """The stored snapshots after a week of nightly runs on one table.

    A load that comes after the last rebuild of its day is missing there, but reaches the days still rebuilt.
    """
    loads, path = _loads(spark, root), work_path(spark, "nightly_snapshots")
    for i in range((last - first).days + 1):
        nightly_run(spark, loads, path, first + dt.timedelta(days=i))
    columns = [c for c in loads.columns if c not in ("event_date", "record_id")]
    return spark.read.parquet(path).select("event_date", "record_id", *columns)


NIGHTLY_SNAPSHOT_RUNS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day, least(CAST(d AS DATE) + 2, DATE '2026-06-24') AS last_run
              FROM generate_series(DATE '2026-06-16', DATE '2026-06-24', INTERVAL 1 DAY) t(d))
SELECT day AS event_date, record_id, account_status, plan_code, seats, mrr, updated_at, loaded_at
FROM (SELECT days.day, r.*, row_number() OVER (PARTITION BY day, record_id ORDER BY event_date DESC, updated_at DESC, loaded_at DESC) AS rn
      FROM days JOIN daily_records r ON r.event_date <= days.day AND r.loaded_at < CAST(last_run + 2 AS TIMESTAMP)) t
WHERE rn = 1
"""
