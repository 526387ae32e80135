"""Stateful streaming forms against their batch counterparts, fed file by file."""
import datetime as dt

from tarn.operators import events as ops
from tarn.plans import events
from tarn.streaming import stateful


def _feed(spark, tmp_path, clean, files=4, sentinel=True):
    src = str(tmp_path / "src")
    ordered = clean.orderBy(*ops.ARRIVAL).collect()
    step = max(1, len(ordered) // files + 1)
    for i in range(0, len(ordered), step):
        spark.createDataFrame(ordered[i:i + step], clean.schema).coalesce(1).write.mode("append").parquet(src)
    if sentinel:
        # a made-up far-future event that moves the watermark past every real event
        row = [None] * len(clean.columns)
        cols = clean.columns
        row[cols.index("event_id")] = "~flush"
        row[cols.index("user_id")] = "~flush"
        row[cols.index("event_time")] = dt.datetime(2100, 1, 1)
        row[cols.index("broker_ts")] = dt.datetime(2100, 1, 1)
        row[cols.index("topic")] = "~"
        row[cols.index("topic_partition")] = 0
        row[cols.index("msg_offset")] = 0
        spark.createDataFrame([tuple(row)], clean.schema).write.mode("append").parquet(src)
    return spark.readStream.schema(clean.schema).option("maxFilesPerTrigger", 1).parquet(src)


def test_late_events_reach_their_window(spark, tmp_path):
    from pyspark.sql import functions as F

    # made-up events: the second batch brings one for a window that the watermark has closed
    batches = [[("u", 1, "1.50"), ("u", 12, None), ("u", 16, "2.00")], [("u", 2, "0.25"), ("u", 31, None)]]
    sink, state = stateful.window_totals_sink(str(tmp_path)), str(tmp_path)

    def windows(delay):
        rows = stateful.read_windows(spark, state, delay).select(F.unix_seconds("window_start"), "events", "order_amount").collect()
        return sorted((a, n, None if x is None else float(x)) for a, n, x in rows)

    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "user_id string, s long, a string").select(
            "user_id", F.timestamp_seconds("s").alias("event_time"), F.col("a").cast("decimal(18,2)").alias("amount"))
        sink(df, i)
        if i == 0:
            assert windows("5 seconds") == [(0, 1, 1.5)]
    sink(df, 1)
    assert windows("5 seconds") == [(0, 2, 1.75), (10, 2, 2.0)]
    assert windows(None) == [(0, 2, 1.75), (10, 2, 2.0), (30, 1, None)]


def test_keyed_totals_sink_replay_is_idempotent(spark, tmp_path):
    from pyspark.sql import functions as F

    rows = [("a", "u1", "2026-01-01 00:00:00"), ("a", "u2", "2026-01-01 00:00:01"), ("b", "u1", "2026-01-01 00:00:02")]
    df = spark.createDataFrame(rows, "event_type string, user_id string, t string").withColumn(
        "event_time", F.to_timestamp("t")).drop("t")
    state = str(tmp_path / "state")
    sink = stateful.keyed_totals_sink(state)
    sink(df, 0)
    sink(df.limit(1), 1)
    sink(df.limit(1), 1)
    got = sorted((r["event_type"], r["events"], r["users"]) for r in stateful.read_totals(spark, state).collect())
    assert got == [("a", 3, 2), ("b", 1, 1)]
    emitted = spark.read.parquet(f"{state}/updates").select("batch", "event_type", "events", "users").collect()
    assert sorted(map(tuple, emitted)) == [(0, "a", 2, 2), (0, "b", 1, 1), (1, "a", 3, 2)]
