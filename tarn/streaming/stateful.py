"""Stateful streaming forms of the event operators.

* ``running_counts``: per key, a count held in state; every event gets the
  count of its key so far (arrival order within a micro-batch).
* ``ordered_release``: per key, events are buffered in state and released in
  event-time order once the watermark passes them; an event-time timeout
  wakes the key when its earliest buffered event becomes releasable.
* ``windowed_counts``: tumbling event-time windows with a bounded
  out-of-orderness watermark, emitted once closed (append mode).
* ``keyed_totals_updates``: unwindowed totals per key in update mode.
* ``count_windows_stream``: per-user blocks of n events in event-time order.
* ``keyed_totals_sink``: exact running totals with distinct users, added to by
  every micro-batch.
* ``window_totals_sink``: tumbling windows with order amounts that late events
  still reach.

Each takes a streaming DataFrame of decoded events and returns a streaming
DataFrame; ``tarn.streaming.sinks.run_available`` writes it exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tarn.operators.events import tumbling_counts
from tarn.sources.files import path_exists, stage

RUNNING_SCHEMA = StructType([StructField("event_id", StringType()), StructField("user_id", StringType()),
                             StructField("broker_ts", TimestampType()), StructField("running_count", LongType())])
ORDERED_SCHEMA = StructType([StructField("event_id", StringType()), StructField("user_id", StringType()),
                             StructField("event_time", TimestampType()), StructField("seq", LongType()),
                             StructField("prev_event_time", TimestampType())])


def _count_state(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    pdf = pd.concat(list(frames), ignore_index=True)
    pdf = pdf.sort_values(["broker_ts", "topic", "topic_partition", "msg_offset"], kind="stable")
    counts = seen + pd.Series(range(1, len(pdf) + 1), index=pdf.index, dtype="int64")
    state.update((int(seen + len(pdf)),))
    yield pd.DataFrame({"event_id": pdf["event_id"], "user_id": pdf["user_id"], "broker_ts": pdf["broker_ts"],
                        "running_count": counts})


def running_counts(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Per event, the number of events of its key seen so far (a count kept in keyed state)."""
    cols = events.select("event_id", key, "broker_ts", "topic", "topic_partition", "msg_offset")
    return cols.groupBy(key).applyInPandasWithState(
        _count_state, RUNNING_SCHEMA, StructType([StructField("count", LongType())]), "append",
        GroupStateTimeout.NoTimeout)


def _release(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    if state.exists:
        pending_json, last_seq, last_time = state.get
        pending = json.loads(pending_json)
    else:
        pending, last_seq, last_time = [], 0, None
    for pdf in frames:
        for eid, uid, t in zip(pdf["event_id"], pdf["user_id"], pdf["event_time"]):
            pending.append([eid, uid, int(pd.Timestamp(t).value // 1000)])
    wm_ms = state.getCurrentWatermarkMs()
    pending.sort(key=lambda e: (e[2], e[0]))
    ready = [e for e in pending if e[2] // 1000 <= wm_ms]
    rest = [e for e in pending if e[2] // 1000 > wm_ms]
    out = []
    prev = last_time
    for eid, uid, us in ready:
        last_seq += 1
        t = pd.Timestamp(us, unit="us")
        out.append((eid, uid, t, last_seq, prev))
        prev = t
    if rest:
        state.update((json.dumps(rest), last_seq, prev))
        state.setTimeoutTimestamp(rest[0][2] // 1000 + 1)
    elif ready or state.exists:
        state.update((json.dumps([]), last_seq, prev))
    if out:
        yield pd.DataFrame(out, columns=["event_id", "user_id", "event_time", "seq", "prev_event_time"])


def ordered_release(events: DataFrame, delay: str = "5 seconds", key: str = "user_id") -> DataFrame:
    """Per key, events released in event-time order once the watermark (max event time - delay) passes.

    Ties in event time release in event-id order; each released event carries
    its 1-based position and the previous released event time of its key.
    """
    state_schema = StructType([StructField("pending", StringType()), StructField("last_seq", LongType()),
                               StructField("last_time", TimestampType())])
    cols = events.select("event_id", key, "event_time").withWatermark("event_time", delay)
    return cols.groupBy(key).applyInPandasWithState(
        _release, ORDERED_SCHEMA, state_schema, "append", GroupStateTimeout.EventTimeTimeout)


def windowed_counts(events: DataFrame, size: str = "10 seconds", delay: str = "5 seconds",
                    key: str = "user_id") -> DataFrame:
    """Per key and tumbling event-time window: events, emitted when the watermark closes the window."""
    g = events.withWatermark("event_time", delay).groupBy(key, F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("events"))
    return g.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def keyed_totals_updates(events: DataFrame, key: str = "event_type") -> DataFrame:
    """Unwindowed totals per key, re-emitted for every key a micro-batch changes (update mode)."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time"),
                                   F.max("event_time").alias("last_event_time"))


def keyed_totals_sink(state_dir: str, key: str = "event_type", user: str = "user_id"):
    """``foreachBatch`` body keeping exact running totals per key; ``read_totals`` adds them up.

    Each batch also emits the new totals of the keys that it changes, into its folder of ``updates``.

    Each batch writes its new distinct (key, user) ``pairs`` and its own share of the ``totals`` into folders
    named by its id.  A replay writes the same folders again, and no other batch's files are touched.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = batch.select(key, user).where(F.col(user).isNotNull()).distinct()
        if path_exists(spark, f"{state_dir}/pairs"):
            known = spark.read.parquet(f"{state_dir}/pairs").where(F.col("batch") < batch_id)
            pairs = pairs.join(known.select(key, user), [key, user], "left_anti")
        pairs = stage(pairs, "batch_pairs")
        pairs.write.mode("overwrite").parquet(f"{state_dir}/pairs/batch={batch_id}")
        part = batch.groupBy(key).agg(F.count(F.lit(1)).alias("events"),
                                      F.min("event_time").alias("first_event_time"),
                                      F.max("event_time").alias("last_event_time"))
        new_users = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("users"))
        part.join(new_users, key, "left").na.fill(0, ["users"]).write.mode("overwrite").parquet(
            f"{state_dir}/totals/batch={batch_id}")
        changed = spark.read.parquet(f"{state_dir}/totals/batch={batch_id}").select(key)
        read_totals(spark, state_dir, key, batch_id).join(changed, key, "left_semi").write.mode("overwrite").parquet(
            f"{state_dir}/updates/batch={batch_id}")

    return sink


def read_totals(spark: SparkSession, state_dir: str, key: str = "event_type", last: int | None = None) -> DataFrame:
    """Per key: events, distinct users, first and last event time over all batches so far, or up to the batch ``last``."""
    parts = spark.read.parquet(f"{state_dir}/totals")
    return (parts if last is None else parts.where(F.col("batch") <= last)).groupBy(key).agg(
        F.sum("events").alias("events"), F.sum("users").alias("users"),
        F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"))


def window_totals_sink(state_dir: str, size: str = "10 seconds"):
    """``foreachBatch`` body that adds each batch's share of the tumbling windows; ``read_windows`` adds them up.

    An event behind the watermark still counts in its window.  A replayed batch writes its own folders again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        tumbling_counts(batch, size).write.mode("overwrite").parquet(f"{state_dir}/windows/batch={batch_id}")
        batch.agg(F.max("event_time").alias("latest")).write.mode("overwrite").parquet(f"{state_dir}/clock/batch={batch_id}")

    return sink


def read_windows(spark: SparkSession, state_dir: str, delay: str | None = "5 seconds") -> DataFrame:
    """Per user and window: events and order amount, for windows that ended ``delay`` before the latest event.

    Without ``delay`` the input has ended, and every window is returned.
    """
    parts = spark.read.parquet(f"{state_dir}/windows")
    if delay is not None:
        clock = spark.read.parquet(f"{state_dir}/clock")
        mark = clock.agg(F.unix_micros(F.max("latest") - F.expr(f"INTERVAL {delay}"))).first()[0]
        parts = parts.where(F.col("window_end") <= F.timestamp_micros(F.lit(mark).cast("long")))
    return parts.groupBy("user_id", "window_start", "window_end").agg(
        F.sum("events").alias("events"), F.sum("order_amount").cast("decimal(18,2)").alias("order_amount"))


COUNT_WINDOW_SCHEMA = StructType([
    StructField("user_id", StringType()), StructField("window_index", LongType()),
    StructField("first_event_time", TimestampType()), StructField("last_event_time", TimestampType()),
    StructField("orders", LongType())])


def _count_windows_fn(n: int):
    def run(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            pending_json, released, w_first, w_last, w_orders = state.get
            pending = json.loads(pending_json)
        else:
            pending, released, w_first, w_last, w_orders = [], 0, None, None, 0
        for pdf in frames:
            for eid, t, et in zip(pdf["event_id"], pdf["event_time"], pdf["event_type"]):
                pending.append([int(pd.Timestamp(t).value // 1000), eid, et == "OrderPlaced"])
        wm_ms = state.getCurrentWatermarkMs()
        pending.sort(key=lambda e: (e[0], e[1]))
        ready = [e for e in pending if e[0] // 1000 <= wm_ms]
        rest = [e for e in pending if e[0] // 1000 > wm_ms]
        out = []
        for us, _eid, is_order in ready:
            t = pd.Timestamp(us, unit="us")
            w_first = t if released % n == 0 else w_first
            w_orders = (0 if released % n == 0 else w_orders) + int(is_order)
            w_last = t
            released += 1
            if released % n == 0:
                out.append((key[0], released // n - 1, w_first, w_last, w_orders))
        state.update((json.dumps(rest), released, w_first, w_last, w_orders))
        if rest:
            state.setTimeoutTimestamp(rest[0][0] // 1000 + 1)
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in COUNT_WINDOW_SCHEMA.fields])

    return run


def count_windows_stream(events: DataFrame, n: int = 100, delay: str = "5 seconds") -> DataFrame:
    """Global window per user with a count trigger: a row for every ``n`` events in event-time order.

    Events wait in keyed state until the watermark passes them, so the count
    follows event time (ties by event id); a final partial window is never
    emitted.
    """
    state_schema = StructType([StructField("pending", StringType()), StructField("released", LongType()),
                               StructField("w_first", TimestampType()), StructField("w_last", TimestampType()),
                               StructField("w_orders", LongType())])
    cols = events.select("user_id", "event_id", "event_time", "event_type").withWatermark("event_time", delay)
    return cols.groupBy("user_id").applyInPandasWithState(
        _count_windows_fn(n), COUNT_WINDOW_SCHEMA, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
