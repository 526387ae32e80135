"""Jobs over the keyed JSON event topics (``event_messages``) and landed user events.

Messages are decoded and checked against the event contract; valid ones are
de-duplicated to the first arrival of each event id ("clean events"), and the
clean events feed the windowed, keyed and ordered reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import events as ops
from tarn.session import work_path
from tarn.sources.files import stage
from tarn.sources.tables import load
from tarn.sources.topics import read_topic_stream
from tarn.streaming.events import read_clean, read_visits, run_clean_events, visits_sink
from tarn.streaming.sinks import land_new, run_available
from tarn.streaming.stateful import keyed_totals_sink, read_totals, read_windows, window_totals_sink


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "event_messages")


def clean(spark: SparkSession, root: str, keep_value: bool = False) -> DataFrame:
    """Valid events, one row per event id (first arrival)."""
    return ops.clean_events(_messages(spark, root), keep_value=keep_value)


def validate_event_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct message: whether it satisfies the event contract and the reasons it does not.

    Rejected messages, with their value and reasons, are written to a quarantine table.
    """
    messages = _messages(spark, root)
    checked = stage(ops.validate(messages), "validated")
    rejected = messages.join(checked.where(~F.col("is_valid")), ops.MESSAGE_ID, "left_semi").dropDuplicates(
        ops.MESSAGE_ID).join(checked.select(*ops.MESSAGE_ID, "reasons"), ops.MESSAGE_ID)
    rejected.write.mode("overwrite").parquet(work_path(spark, "quarantine_messages"))
    return checked


def read_event_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct message: its typed event columns, consumed from the topic as a stream.

    The topic is read with its declared schema.  Decoded events land by arrival day, and a copy of a message
    that has landed already is left out; late messages land like all others.
    """
    stream = read_topic_stream(spark, root, "event_messages")
    decoded = ops.decode_stream(stream).withColumn("arrival_date", F.to_date("broker_ts"))
    path = work_path(spark, "decoded_events")
    sink = land_new(path, ops.MESSAGE_ID, ["arrival_date"], decoded.schema)
    run_available(decoded, work_path(spark, "decoded_events_checkpoint"), sink=sink)
    return spark.read.parquet(path).select(*ops.DECODED_COLUMNS)


def dedupe_retry_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events without retry duplicates: the first arrival of each event id."""
    return clean(spark, root).select("event_id", "topic", "topic_partition", "msg_offset", "user_id",
                                     "event_type", "event_time", "broker_ts")


def _run_stream(spark: SparkSession, events: DataFrame, sink) -> None:
    """Land clean events as a table, and stream that through ``sink`` until its end."""
    path = work_path(spark, "landed_events")
    events.write.parquet(path)
    stream = spark.readStream.schema(events.schema).parquet(path)
    run_available(stream, work_path(spark, "landed_events_checkpoint"), sink=sink)


def tumbling_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user and 10-second event-time window: events and order amount.

    The clean events are streamed; each micro-batch adds to its windows, late events too.
    """
    events = clean(spark, root, keep_value=True).select("user_id", "event_time", ops.placed_amount().alias("amount"))
    state = work_path(spark, "window_totals")
    _run_stream(spark, events, window_totals_sink(state, "10 seconds"))
    return read_windows(spark, state, delay=None)


def sliding_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per event type and one-minute window sliding by 10 seconds: events and distinct users."""
    return ops.sliding_counts(clean(spark, root), "60 seconds", "10 seconds")


def session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per user: activity sessions closed by 30 minutes of inactivity."""
    return ops.sessions(clean(spark, root), "30 minutes")


def session_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date: how many sessions search, fill a cart and order, and what they spend.

    The topic is read as a stream, and a late event still joins or bridges its sessions.
    """
    path = work_path(spark, "visits")
    run_available(read_topic_stream(spark, root, "event_messages"), work_path(spark, "visits_checkpoint"), sink=visits_sink(path))
    return ops.session_funnel(read_visits(spark, path), "30 minutes")


def count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per user: one row per complete block of 100 events in event-time order."""
    return ops.count_windows(clean(spark, root).select("user_id", "event_id", "event_time", "event_type"), 100)


def late_event_split(spark: SparkSession, root: str) -> DataFrame:
    """Per event: whether it arrived behind the 5-second watermark, and by how much.

    Late events are also written to a side table instead of being dropped.
    """
    ev = clean(spark, root).select("event_id", "event_time", *ops.ARRIVAL)
    split = stage(ops.late_split(ev, 5000), "late_split")
    split.where(F.col("is_late")).write.mode("overwrite").parquet(work_path(spark, "late_events"))
    return split


def flatten_event_properties(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean event and top-level property."""
    return ops.flatten_properties(clean(spark, root, keep_value=True))


def keyed_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: events, distinct users, first and last event time, updated by every micro-batch."""
    state = work_path(spark, "keyed_totals")
    _run_stream(spark, clean(spark, root).select("event_type", "user_id", "event_time"), keyed_totals_sink(state))
    return read_totals(spark, state)


def running_count_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Per event: the user's running event count in arrival order."""
    ev = clean(spark, root).select("event_id", "user_id", *ops.ARRIVAL)
    return ops.running_count(ev, "user_id")


def event_time_ordering(spark: SparkSession, root: str) -> DataFrame:
    """Per event: its position in the user's event-time order and the previous event time."""
    return ops.event_time_order(clean(spark, root).select("event_id", "user_id", "event_time"), "user_id")


def rekey_topic(spark: SparkSession, root: str, partitions: int = 24) -> DataFrame:
    """Per event: the new message key and one of 24 partitions, fixed per key.

    The re-keyed messages are published as key and JSON value bytes to the
    output topic (files partitioned by the new partition number).
    """
    fields = ["user_id", "event_type", "event_time", "session_id", "channel"]
    keyed = stage(ops.rekey(clean(spark, root), partitions, keep=fields), "rekeyed")
    out = keyed.select(F.encode("new_key", "UTF-8").alias("key"),
                       F.encode(F.to_json(F.struct("event_id", *fields)), "UTF-8").alias("value"),
                       F.col("new_partition").alias("partition"))
    # a large partition is split over several tasks and files
    out.hint("rebalance", "partition").write.mode("overwrite").partitionBy("partition").parquet(
        work_path(spark, "rekeyed_topic"))
    return keyed.select("event_id", "new_key", "new_partition")


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour and channel: distinct users, events and purchases."""
    return ops.hourly_active(clean(spark, root))


def ingestion_time_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and one-minute window of broker time: messages and distinct keys."""
    return ops.ingestion_counts(_messages(spark, root), "60 seconds")


INGESTION_TIME_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM event_messages)
SELECT topic, time_bucket(INTERVAL 60 SECOND, broker_ts) AS window_start,
       time_bucket(INTERVAL 60 SECOND, broker_ts) + INTERVAL 60 SECOND AS window_end,
       count(*) AS messages, count(DISTINCT msg_key) AS keys
FROM m GROUP BY 1, 2, 3
"""


def partition_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: rows, share of the topic, distinct keys and a hot flag."""
    return ops.partition_balance(_messages(spark, root), 2.0)


PARTITION_BALANCE_SQL = """
WITH p AS (SELECT topic, topic_partition, count(*) AS rows, count(DISTINCT msg_key) AS keys
           FROM event_messages GROUP BY 1, 2)
SELECT topic, topic_partition, rows, rows / sum(rows) OVER (PARTITION BY topic) AS share, keys,
       rows > 2 * (sum(rows) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS hot
FROM p
"""


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 message keys with the most rows and their share of all rows."""
    return ops.hot_keys(_messages(spark, root), 20)


HOT_KEY_REPORT_SQL = """
WITH k AS (SELECT msg_key, count(*) AS rows FROM event_messages WHERE msg_key IS NOT NULL GROUP BY 1),
     t AS (SELECT count(*) AS total FROM event_messages)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, msg_key) AS INTEGER) AS rank, decode(msg_key) AS key_text,
       rows, rows / total AS share
FROM k, t ORDER BY rows DESC, msg_key LIMIT 20
"""


def upcast_schema_versions(spark: SparkSession, root: str) -> DataFrame:
    """Messages read as schema version 3, with version 4 routed to a versioned topic."""
    return ops.upcast(_messages(spark, root), 3, (4,))


def encode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed user events encoded as message key (user_id:event_date) and JSON value bytes."""
    return ops.encode(load(spark, root, "user_events"), ["user_id", "event_date"])


def event_topic_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """The clean events table after the whole topic is streamed through validation and de-duplication."""
    clean_path = work_path(spark, "clean_events")
    quarantine = work_path(spark, "quarantine_events")
    checkpoint = work_path(spark, "clean_events_checkpoint")
    run_clean_events(read_topic_stream(spark, root, "event_messages"), clean_path, quarantine, checkpoint)
    return read_clean(spark, clean_path)
