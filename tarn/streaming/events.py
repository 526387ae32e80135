"""The clean-events stream: consume the event topics, validate, de-duplicate, write exactly once.

Each micro-batch is validated against the event contract; rejected messages
go to a quarantine table with their reasons, and valid events are upserted
into the clean table, which is partitioned by event date and read with the first
arrival of every event id.  Both writes are idempotent per batch (the
quarantine folder is named by batch id and overwritten; reading keeps the
earliest arrival), so a restart from the checkpoint neither loses nor repeats
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions import events as ev
from tarn.operators.events import ARRIVAL, MESSAGE_ID, placed_amount, valid_events, with_parsed
from tarn.sources.files import stage
from tarn.streaming.sinks import read_keyed, run_available, upsert_batch

CLEAN_COLUMNS = ["event_id", "user_id", "event_type", "event_time", "event_date", "session_id", "channel",
                 "schema_id", "broker_ts"]


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = with_parsed(batch.dropDuplicates(MESSAGE_ID)).withColumn("__r", ev.reasons())
    cols = ev.decoded_columns()
    tagged = stage(p.select(*MESSAGE_ID, "broker_ts", "msg_key", "msg_value", F.col("__r").alias("reasons"),
                            *cols.values()), "events_tagged")
    valid = tagged.where(F.size("reasons") == 0).withColumn("event_date", F.to_date("event_time"))
    rejected = tagged.where(F.size("reasons") > 0).select(*MESSAGE_ID, "broker_ts", "msg_key", "msg_value", "reasons")
    return valid, rejected


def clean_events_sink(clean_path: str, quarantine_path: str):
    """``foreachBatch`` body writing the clean and quarantine tables."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = _split(batch)
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        keep = valid.select(*CLEAN_COLUMNS, "topic", "topic_partition", "msg_offset")
        upsert_batch(clean_path, keep, "event_id", ARRIVAL, earliest=True, partition_by=["event_date"])

    return sink


def run_clean_events(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                     interval: str | None = None):
    """Run the clean-events stream (until the input is consumed, or every ``interval``)."""
    return run_available(stream, checkpoint, sink=clean_events_sink(clean_path, quarantine_path), interval=interval)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return read_keyed(spark, clean_path, "event_id", ARRIVAL, earliest=True).select(*CLEAN_COLUMNS)


def visits_sink(path: str):
    """``foreachBatch`` body that adds the valid events of each batch, with order amounts, to the table at ``path``.

    ``read_visits`` picks the first arrival of every event id, in whatever order messages come.  So an event that is
    late, or one that a stopped run has written already, changes no result but its own.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        events = valid_events(batch).select("event_id", *ARRIVAL, "user_id", "event_type", "event_time", placed_amount().alias("amount"))
        upsert_batch(path, events, "event_id", ARRIVAL, earliest=True)

    return sink


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, "event_id", ARRIVAL, earliest=True)
