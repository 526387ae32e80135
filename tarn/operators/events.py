"""Event stream operators in batch form: decode, validate, de-duplicate, window, order, re-key.

The same functions accept streaming DataFrames where Spark allows it (decode,
validate, windowed aggregates); the keyed-state forms live in
``tarn.streaming``.  Arrival order is ``broker_ts`` then topic, partition and
offset; event time is the ``timestamp`` field of the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarn.functions import events as ev
from tarn.operators import ordering
from tarn.operators.common import spread

MESSAGE_ID = ["topic", "topic_partition", "msg_offset"]
ARRIVAL = ["broker_ts", "topic", "topic_partition", "msg_offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): rows landed twice are exact copies."""
    return messages.dropDuplicates(MESSAGE_ID)


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add ``__v`` (the value as a VARIANT when it is UTF-8 text of a JSON object) and, in separate
    projections, each field's JSON type, typed values and the event time, each computed once per row."""
    # The parse sits in a generator (a one-element explode): predicate pushdown and projection
    # collapsing substitute aliases, and would otherwise copy the parse into every later use.
    parsed = F.explode(F.array(F.struct(ev.parse(ev.value_text(F.col("msg_value"))).alias("v")))).alias("__p")
    p = messages.select("*", parsed).withColumn("__v", F.col("__p.v")).drop("__p")
    p = p.withColumns(ev.field_columns(F.col("__v")))
    p = p.withColumns(ev.field_values())
    return p.withColumn("__event_time", ev.event_time_column())


def decode(messages: DataFrame) -> DataFrame:
    """Typed event columns per distinct message (missing, NULL or mistyped fields are NULL).

    Parsing runs before the de-duplication shuffle, on input spread over the
    cluster (the shuffled output of a small table would be coalesced into a
    few partitions and leave the parsing to them).
    """
    p = with_parsed(spread(messages))
    cols = ev.decoded_columns()
    return p.dropDuplicates(MESSAGE_ID).select(
        "topic", "topic_partition", "msg_offset",
        F.col("msg_key").cast("string").alias("msg_key"), "broker_ts",
        cols["schema_id"], cols["event_id"], cols["event_type"], cols["user_id"], cols["event_time"],
        cols["session_id"], cols["channel"],
    )


DECODED_COLUMNS = ["topic", "topic_partition", "msg_offset", "msg_key", "broker_ts", "schema_id", "event_id",
                   "event_type", "user_id", "event_time", "session_id", "channel"]


def decode_stream(stream: DataFrame) -> DataFrame:
    """Streaming form of ``decode``; copies of a message are left for the sink to drop (``land_new``)."""
    p = with_parsed(stream)
    cols = ev.decoded_columns()
    return p.select("topic", "topic_partition", "msg_offset", F.col("msg_key").cast("string").alias("msg_key"),
                    "broker_ts", *[cols[c] for c in DECODED_COLUMNS[5:]])


def validate(messages: DataFrame) -> DataFrame:
    """Per distinct message: ``is_valid`` and the list of contract ``reasons`` it breaks."""
    p = with_parsed(spread(messages)).withColumn("__r", ev.reasons())
    out = p.select(*MESSAGE_ID, (F.size("__r") == 0).alias("is_valid"), F.col("__r").alias("reasons"))
    return out.dropDuplicates(MESSAGE_ID)


def valid_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded events of the messages that satisfy the contract.

    Rows landed twice stay here as copies; ``first_arrival`` collapses them
    with retries, since copies share event id and arrival.
    """
    p = with_parsed(spread(messages)).withColumn("__r", ev.reasons())
    cols = ev.decoded_columns()
    extra = [F.col(c) for c in keep]
    valid = p.where(F.size("__r") == 0)
    return valid.select(
        *MESSAGE_ID, "broker_ts", F.col("msg_key").cast("string").alias("msg_key"),
        cols["schema_id"], cols["event_id"], cols["event_type"], cols["user_id"], cols["event_time"],
        cols["session_id"], cols["channel"], F.col("__v").alias("value"), *extra,
    )


def first_arrival(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the earliest arrival (broker_ts, topic, partition, offset).

    A ``min(struct(arrival..., row...))`` aggregate: partial on the map side,
    so retried or repeated messages collapse before the shuffle.  VARIANT
    columns cannot be ordered, so they travel through the aggregate as JSON
    text and are parsed back afterwards.
    """
    cols = [c for c in df.columns if c != key]
    variant_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "variant"}

    def carried(c):
        return F.to_json(F.col(c)).alias(c) if c in variant_cols else F.col(c).alias(c)

    packed = F.struct(*[F.col(c) for c in ARRIVAL], *[carried(c) for c in cols if c not in ARRIVAL])
    firsts = df.groupBy(key).agg(F.min(packed).alias("__f"))
    out = firsts.select(key, *[(F.try_parse_json(F.col(f"__f.{c}")) if c in variant_cols else F.col(f"__f.{c}"))
                               .alias(c) for c in cols])
    return out.select(*df.columns)


def clean_events(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Valid events de-duplicated to the first arrival of each event id."""
    v = valid_events(messages)
    if not keep_value:
        v = v.drop("value")
    return first_arrival(v)


def order_amount(value: Column) -> Column:
    """``properties.amount`` (a decimal string) as decimal(18,2); NULL when absent or unreadable."""
    return F.try_variant_get(value, "$.properties.amount", "string").try_cast("decimal(18,2)")


def placed_amount() -> Column:
    """Amount of an OrderPlaced event that carries its ``value``; NULL for other events."""
    return F.when(F.col("event_type") == "OrderPlaced", order_amount(F.col("value")))


def tumbling_counts(events: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per user and fixed window: events and summed amounts (events carry ``amount``)."""
    g = events.groupBy("user_id", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").cast("decimal(18,2)").alias("order_amount"))
    return g.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "order_amount")


def sliding_counts(events: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
                   key: str = "event_type") -> DataFrame:
    """Per key and overlapping window: events and distinct users."""
    g = events.groupBy(key, F.window("event_time", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    return g.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "users")


def sessions(events: DataFrame, gap: str = "30 minutes", key: str = "user_id") -> DataFrame:
    """Activity sessions per key closed by ``gap`` of inactivity (events exactly ``gap`` apart share one).

    Sessions are assigned by a range-partitioned scan (one key's events may
    span many tasks) and then aggregated per (key, session start) with partial
    aggregation, so a key holding a large share of the events does not land
    in one task.  For streams, ``session_window`` gives the same sessions.
    """
    seconds = _interval_seconds(gap)
    tagged = ordering.sessionize(events.select(key, "event_time", "event_type"), key, "event_time", seconds)
    g = tagged.groupBy(key, "__session_start").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_type").alias("event_types"),
        F.max("event_time").alias("__last"))
    return g.select(key, F.col("__session_start").alias("session_start"),
                    (F.col("__last") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("session_end"),
                    "events", "event_types")


def session_funnel(events: DataFrame, gap: str = "30 minutes", key: str = "user_id") -> DataFrame:
    """Per date: sessions, those that search, fill a cart and order, and what their orders amount to.

    A session belongs to the date of its first event, and the steps are counted independently.  ``events`` carry
    ``amount``; one without it adds nothing.
    """
    tagged = ordering.sessionize(events.select(key, "event_time", "event_type", "amount"), key, "event_time", _interval_seconds(gap))
    steps = {"searched": "SearchPerformed", "carted": "ItemAddedToCart", "ordered": "OrderPlaced"}
    each = tagged.groupBy(key, "__session_start").agg(
        *[F.max((F.col("event_type") == kind).cast("int")).alias(step) for step, kind in steps.items()],
        F.sum("amount").alias("revenue"))
    return each.groupBy(F.to_date("__session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(step).alias(step) for step in steps],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def _interval_seconds(text: str) -> int:
    """Seconds of a duration such as ``30 minutes`` or ``10 seconds``."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    number, unit = text.split()
    return int(float(number) * units[unit.lower().rstrip("s")])


def count_windows(events: DataFrame, n: int = 100, key: str = "user_id",
                  order: Sequence[str] = ("event_time", "event_id")) -> DataFrame:
    """Global window per key with a count trigger: one row per complete block of ``n`` events."""
    ranked = ordering.rank_within_key(events, key, list(order))
    idx = F.floor((F.col("__rank") - 1) / n).cast("long")
    g = ranked.groupBy(key, idx.alias("window_index")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_if(F.col("event_type") == "OrderPlaced").alias("orders"))
    return g.where(F.col("__n") == n).drop("__n")


def late_split(events: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Per event: the watermark it saw (greatest earlier-arrived event time minus the delay) and lateness."""
    wm = ordering.prefix_max_before(events, "event_time", ARRIVAL)
    watermark = F.col("__prev_max") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")
    late = F.coalesce(F.col("event_time") < watermark, F.lit(False))
    diff_us = F.unix_micros(watermark) - F.unix_micros(F.col("event_time"))
    lateness = F.when(late, F.floor(diff_us / 1000)).otherwise(F.lit(0)).cast("long")
    return wm.select("event_id", "event_time", "broker_ts", late.alias("is_late"), lateness.alias("lateness_ms"))


def flatten_properties(events: DataFrame) -> DataFrame:
    """One row per event and top-level property: the value as text (strings unquoted, others as JSON)."""
    props = F.variant_get(F.col("value"), "$.properties", "variant")
    objs = events.select("event_id", props.alias("__p")).where(
        F.schema_of_variant(F.col("__p")).startswith("OBJECT"))
    exploded = objs.select("event_id", F.explode(F.expr("cast(__p as map<string, variant>)")).alias("prop_key", "__val"))
    kind = F.schema_of_variant(F.col("__val"))
    text = (F.when(kind == "VOID", F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(F.col("__val"), "$", "string"))
            .otherwise(F.to_json(F.col("__val"))))
    return exploded.select("event_id", "prop_key", text.alias("prop_value"))


def keyed_totals(events: DataFrame, key: str = "event_type") -> DataFrame:
    """Unwindowed totals per key: events, distinct users, first and last event time."""
    return events.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))


def running_count(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Per event, the number of events of its key arriving at or before it."""
    ranked = ordering.rank_within_key(events, key, ARRIVAL)
    return ranked.select("event_id", key, "broker_ts", F.col("__rank").alias("running_count"))


def event_time_order(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Per event, its position within its key by (event_time, event_id) and the previous event time."""
    ranked = ordering.rank_within_key(events, key, ["event_time", "event_id"], carry_prev="event_time")
    return ranked.select("event_id", key, "event_time", F.col("__rank").alias("seq"),
                         F.col("__prev_event_time").alias("prev_event_time"))


def rekey(events: DataFrame, partitions: int = 24, partitioner=None, keep: Sequence[str] = ()) -> DataFrame:
    """New message key (session id when present, else user id), its partition, and the columns in ``keep``.

    The default partitioner is ``pmod(hash(key), n)``; ``partitioner(key, n)``
    may return any Column that depends on the key only, so one key always
    lands in one partition.
    """
    new_key = F.when(F.length("session_id") > 0, F.col("session_id")).otherwise(F.col("user_id"))
    part = partitioner or (lambda k, n: F.pmod(F.hash(k), F.lit(n)))
    return events.select("event_id", new_key.alias("new_key"), *keep).withColumn(
        "new_partition", part(F.col("new_key"), partitions).cast("int"))


def with_time(df: DataFrame, mode: str = "event", col: str = "event_time", delay: str = "5 seconds",
              ingestion_col: str = "broker_ts") -> DataFrame:
    """Choose the time that drives windows: event time (``col``), ingestion time (``ingestion_col``) or
    processing time (now), as column ``ts`` with a bounded out-of-orderness watermark of ``delay``."""
    if mode == "event":
        ts = F.col(col)
    elif mode == "ingestion":
        ts = F.col(ingestion_col)
    elif mode == "processing":
        ts = F.current_timestamp()
    else:
        raise ValueError(f"unknown time mode {mode!r}")
    return df.withColumn("ts", ts).withWatermark("ts", delay)


def hourly_active(events: DataFrame) -> DataFrame:
    """Distinct users, events and purchases per UTC hour and channel ('unknown' when absent)."""
    return events.groupBy(F.date_trunc("hour", "event_time").alias("hour"),
                          F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "OrderPlaced").alias("purchases"))


def ingestion_counts(messages: DataFrame, size: str = "60 seconds") -> DataFrame:
    """Messages and distinct keys per topic over windows of ingestion (broker) time."""
    g = distinct_messages(messages).groupBy("topic", F.window("broker_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("msg_key").alias("keys"))
    return g.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "keys")


def partition_balance(messages: DataFrame, hot_factor: float = 2.0) -> DataFrame:
    """Rows, share and distinct keys per topic partition; ``hot`` above ``hot_factor`` x the topic mean."""
    per = messages.groupBy("topic", "topic_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("msg_key").alias("keys"))
    # per-partition rows are few (one per topic partition), so the per-topic window is cheap
    w = Window.partitionBy("topic")
    total = F.sum("rows").over(w)
    mean = total / F.count(F.lit(1)).over(w)
    return per.select("topic", "topic_partition", "rows", (F.col("rows") / total).cast("double").alias("share"),
                      "keys", (F.col("rows") > F.lit(hot_factor) * mean).alias("hot"))


def hot_keys(messages: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` message keys by rows (ties by key bytes), with their share of all rows."""
    total = messages.count()
    per = messages.where(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(F.count(F.lit(1)).alias("rows"))
    best = per.orderBy(F.desc("rows"), F.asc("msg_key")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("msg_key")))
    return best.select(rank.cast("int").alias("rank"), F.col("msg_key").cast("string").alias("key_text"), "rows",
                       (F.col("rows") / F.lit(total)).cast("double").alias("share"))


def upcast(messages: DataFrame, newest_compatible: int = 3, incompatible: Sequence[int] = (4,)) -> DataFrame:
    """Read versions up to ``newest_compatible`` as that version; route incompatible ones to ``topic-vN``."""
    p = with_parsed(spread(messages)).where(F.col("__v").isNotNull()).dropDuplicates(MESSAGE_ID)
    keep = p.withColumn("__sid", F.col("__i_schema_id")).where(
        F.col("__sid").between(1, newest_compatible) | F.col("__sid").isin(list(incompatible)))
    compatible = F.col("__sid") <= newest_compatible
    target = F.when(compatible, F.col("topic")).otherwise(F.concat(F.col("topic"), F.lit("-v"), F.col("__sid")))
    return keep.select(
        "topic_partition", "msg_offset", "topic", F.col("__sid").cast("int").alias("schema_id"),
        target.alias("target_topic"), F.col("__s_event_id").alias("event_id"),
        F.when(compatible, F.col("__s_user_id")).alias("user_id"),
        F.col("__s_session_id").alias("session_id"), F.col("__s_channel").alias("channel"),
    )


def properties_text(value: Column) -> Column:
    """``properties`` as compact JSON text, ``'{}'`` when absent."""
    p = F.variant_get(value, "$.properties", "variant")
    return F.when(p.isNull(), F.lit("{}")).otherwise(F.to_json(p))


def encode(df: DataFrame, key_cols: Sequence[str], date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Message key (key columns joined by ':') and JSON value of all columns, both UTF-8 bytes.

    Dates render as ``yyyy-MM-dd``, timestamps as ISO-8601 UTC with
    microseconds, and NULLs stay as JSON null, so parsing the value gives back
    every column.
    """
    key_parts = []
    for c in key_cols:
        t = df.schema[c].dataType.typeName()
        key_parts.append(F.date_format(c, date_format) if t == "date" else F.col(c).cast("string"))
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                      {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                       "dateFormat": date_format})
    return df.select(F.encode(F.concat_ws(":", *key_parts), "UTF-8").alias("msg_key"),
                     F.encode(value, "UTF-8").alias("msg_value"))
