"""Incremental model runs over the landed user events (``user_events``).

The jobs pick a run date's rows, select rows past a high-water mark, append
or merge increments, align and evolve schemas, replace or overwrite date
partitions, and run the daily model refresh end to end with retention and
tags.  Tables are written below the session's checkpoint folder and read
back, so each job returns the table as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import governance as gov
from tarn.operators import incremental as inc
from tarn.operators.common import latest_per_key, ts_lit
from tarn.session import work_path
from tarn.sources.files import register_table
from tarn.sources.files import overwrite_partitions
from tarn.sources.tables import load
from tarn.streaming.sinks import merge_batch, read_merged

MODEL = "user_events_daily"
CUTOVER = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "user_events")


def run_date_slice(spark: SparkSession, root: str, run_date=dt.date(2026, 6, 15)) -> DataFrame:
    """The events of one logical day by their UTC event time, stamped with that day."""
    return inc.for_run_date(_events(spark, root), "created_at", run_date)


RUN_DATE_SLICE_SQL = """
SELECT DATE '2026-06-15' AS event_date, user_id, session_id, event_type, properties, created_at, ingested_at
FROM user_events WHERE CAST(created_at AS DATE) = DATE '2026-06-15'
"""


def _target_before(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root).where(F.col("ingested_at") < ts_lit(CUTOVER))


def high_water_mark_load(spark: SparkSession, root: str) -> DataFrame:
    """Source events newer than the target's greatest event time."""
    return inc.newer_than_target(_events(spark, root), _target_before(spark, root), "created_at")


_HWM = "(SELECT max(created_at) FROM user_events WHERE ingested_at < TIMESTAMPTZ '2026-06-15 00:00:00+00')"
HIGH_WATER_MARK_LOAD_SQL = f"""
SELECT * FROM user_events WHERE {_HWM} IS NULL OR created_at > {_HWM}
"""


def append_increment(spark: SparkSession, root: str) -> DataFrame:
    """The target after appending the high-water-mark increment (new files only)."""
    path = work_path(spark, "user_events_append")
    _target_before(spark, root).write.parquet(path)
    before = set(f for f, _ in inc.list_data_files(spark, path))
    increment = inc.newer_than_target(_events(spark, root), spark.read.parquet(path), "created_at")
    increment.write.mode("append").parquet(path)
    after = set(f for f, _ in inc.list_data_files(spark, path))
    if not before <= after:
        raise RuntimeError("append replaced existing files")
    return spark.read.parquet(path)


APPEND_INCREMENT_SQL = f"""
SELECT * FROM user_events WHERE ingested_at < TIMESTAMPTZ '2026-06-15 00:00:00+00'
UNION ALL
SELECT * FROM user_events WHERE {_HWM} IS NULL OR created_at > {_HWM}
"""


def _model(spark: SparkSession, root: str) -> dict:
    return gov.model_spec(load(spark, root, "model_specs"), MODEL)


def align_to_target(spark: SparkSession, root: str) -> DataFrame:
    """Events projected by name onto the model's columns, in its order."""
    return inc.align_to(_events(spark, root), [f["name"] for f in _model(spark, root)["fields"]])


ALIGN_TO_TARGET_SQL = "SELECT event_date, user_id, session_id, event_type, properties, created_at FROM user_events"


def insert_overwrite_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The table after overwriting exactly the event-date partitions present in the source."""
    ev = _events(spark, root)
    path = work_path(spark, "user_events_overwrite")
    target = ev.where(F.col("event_date").between(F.lit(dt.date(2026, 6, 10)), F.lit(dt.date(2026, 6, 14))))
    target.write.partitionBy("event_date").parquet(path)
    source = ev.where(F.col("event_date").isin(dt.date(2026, 6, 14), dt.date(2026, 6, 15))).distinct()
    overwrite_partitions(source, path, ["event_date"])
    return spark.read.parquet(path).select(*ev.columns)


INSERT_OVERWRITE_PARTITIONS_SQL = """
SELECT * FROM user_events WHERE event_date BETWEEN DATE '2026-06-10' AND DATE '2026-06-13'
UNION ALL
SELECT DISTINCT * FROM user_events WHERE event_date IN (DATE '2026-06-14', DATE '2026-06-15')
"""


def user_events_daily_refresh(spark: SparkSession, root: str, run_date=dt.date(2026, 6, 15)) -> DataFrame:
    """Daily model run: replace the run date's partition of the model table, apply retention, tag it.

    Earlier runs built the table from June 1st up to the day before; the run
    for ``run_date`` then replaces only its own partition.
    """
    ev = _events(spark, root)
    spec = _model(spark, root)
    path = work_path(spark, "user_events_daily")
    d = dt.date.fromisoformat(str(run_date))
    history = ev.where(F.col("event_date") >= F.lit(dt.date(2026, 6, 1)))
    inc.materialize(spark, spec, history, d - dt.timedelta(days=1), path, today=d)
    inc.materialize(spark, spec, history, d, path, today=d)
    columns = [f["name"] for f in spec["fields"]]
    tags = [r.asDict() for r in gov.model_tags(load(spark, root, "model_specs")).where(
        F.col("model_name") == MODEL).collect()]
    name = register_table(spark, path, f"{MODEL}_{path.rsplit('-', 1)[-1]}")
    gov.apply_tags(spark, name, tags)
    return gov.with_column_tags(spark.table(name).select(*columns), tags)


USER_EVENTS_DAILY_REFRESH_SQL = """
SELECT event_date, user_id, session_id, event_type, properties, created_at FROM user_events
WHERE event_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-15'
"""


def user_events_merge_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per-user table of latest events after merging the next day's latest events by user id."""
    ev = _events(spark, root)
    order = ["created_at", "ingested_at"]
    target = latest_per_key(ev.where(F.col("ingested_at") < ts_lit(CUTOVER)), ["user_id"], order)
    day = ev.where((F.col("ingested_at") >= ts_lit(CUTOVER))
                   & (F.col("ingested_at") < ts_lit(CUTOVER + dt.timedelta(days=1))))
    source = latest_per_key(day, ["user_id"], order)
    path = work_path(spark, "user_latest")
    for rows in (target, source):
        merge_batch(spark, path, rows, "user_id")
    merged = read_merged(spark, path, "user_id")
    return merged.select("user_id", *[c for c in ev.columns if c != "user_id"])


def _latest_sql(where: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, ingested_at DESC,
         event_date DESC NULLS LAST, session_id DESC NULLS LAST, event_type DESC NULLS LAST,
         properties DESC NULLS LAST) AS rn
  FROM user_events WHERE {where}) WHERE rn = 1"""


USER_EVENTS_MERGE_LATEST_SQL = f"""
WITH t AS ({_latest_sql("ingested_at < TIMESTAMPTZ '2026-06-15 00:00:00+00'")}),
     s AS ({_latest_sql("ingested_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'")})
SELECT user_id, event_date, session_id, event_type, properties, created_at, ingested_at FROM (
  SELECT * FROM t WHERE user_id NOT IN (SELECT user_id FROM s)
  UNION ALL SELECT * FROM s)
"""


def evolve_target_schema(target: DataFrame, source: DataFrame, policy: str = "append_new_columns") -> DataFrame:
    """An older target meeting new source columns, combined under a schema-change policy."""
    return inc.evolve_schema(target, source, policy)


def replace_where_partitions(spark: SparkSession, target: DataFrame, source: DataFrame, predicates) -> DataFrame:
    """The table after replacing the rows matching the predicates with the source rows.

    The target is stored partitioned by event date; only partitions the
    predicate or the source touch are rewritten, and emptied ones dropped.
    """
    path = work_path(spark, "user_events_replace")
    target.write.partitionBy("event_date").parquet(path)
    inc.replace_where_table(spark, path, source, predicates, "event_date")
    return spark.read.parquet(path).select(*target.columns)
