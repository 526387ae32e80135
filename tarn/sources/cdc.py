"""Change-data-capture messages: routing by topic and decoding of the change envelope.

Each message value is JSON ``{schema, payload: {before, after, source, op, ts_ms}}``;
``source`` carries the log position (``lsn``), the source time (``ts_ms``)
and a ``snapshot`` flag.  Decimals arrive as strings and row times as
integer microseconds.  Field names are parameters of the row schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

MESSAGE_ID = ["topic", "topic_partition", "msg_offset"]

SOURCE_SCHEMA = StructType([
    StructField("ts_ms", LongType()), StructField("snapshot", StringType()), StructField("db", StringType()),
    StructField("schema", StringType()), StructField("table", StringType()), StructField("txId", LongType()),
    StructField("lsn", LongType()),
])


def envelope_schema(row_schema: StructType) -> StructType:
    """JSON schema of a change message value for rows shaped like ``row_schema``."""
    payload = StructType([
        StructField("before", row_schema), StructField("after", row_schema), StructField("source", SOURCE_SCHEMA),
        StructField("op", StringType()), StructField("ts_ms", LongType()),
    ])
    return StructType([StructField("payload", payload)])


def topic_name(prefix: str, schema: str, table: str) -> str:
    return f"{prefix}.{schema}.{table}"


def route_cdc(messages: DataFrame, prefix: str, schemas: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """Messages of included tables (``schema.table``) whose schema is included, once per message id.

    The allowed topics form a short literal list, so the filter is an ``IN``
    that Parquet can push down.  Schema-change and heartbeat topics never
    match.
    """
    allowed = [topic_name(prefix, *t.split(".", 1)) for t in tables if t.split(".", 1)[0] in set(schemas)]
    kept = messages.where(F.col("topic").isin(allowed)).dropDuplicates(MESSAGE_ID)
    rest = F.expr(f"substring(topic, {len(prefix) + 2})")
    return kept.select(*MESSAGE_ID, F.substring_index(rest, ".", 1).alias("source_schema"),
                       F.substring_index(rest, ".", -1).alias("source_table"))


def decode_cdc(messages: DataFrame, row_schema: StructType, value_col: str = "msg_value") -> DataFrame:
    """Add ``op``, ``before``, ``after``, ``lsn``, ``source_ts`` and ``snapshot`` from the change envelope."""
    env = F.from_json(F.col(value_col), envelope_schema(row_schema)).alias("__env")
    p = messages.withColumn("__env", env)
    return p.select(
        *[c for c in messages.columns],
        F.col("__env.payload.op").alias("op"),
        F.col("__env.payload.before").alias("before"),
        F.col("__env.payload.after").alias("after"),
        F.col("__env.payload.source.lsn").alias("lsn"),
        F.timestamp_millis(F.col("__env.payload.source.ts_ms")).alias("source_ts"),
        F.coalesce(F.col("__env.payload.source.snapshot") == F.lit("true"), F.lit(False)).alias("snapshot"),
    )


def row_image(decoded: DataFrame, casts: dict[str, str | DataType | None]) -> list[Column]:
    """Row values from ``after``, or from ``before`` when there is no after image (deletes).

    ``casts`` maps each field to a target type: ``"decimal(12,2)"`` for
    decimal strings, ``"micros"`` for integer microseconds, None to keep it.
    """
    img = F.coalesce(F.col("after"), F.col("before"))
    out = []
    for name, t in casts.items():
        v = img.getField(name)
        if t == "micros":
            v = F.timestamp_micros(v)
        elif t is not None:
            v = v.try_cast(t)
        out.append(v.alias(name))
    return out


CUSTOMER_ROW = StructType([
    StructField("id", LongType()), StructField("email", StringType()), StructField("full_name", StringType()),
    StructField("country", StringType()), StructField("balance", StringType()), StructField("tier", StringType()),
    StructField("updated_at", LongType()), StructField("phone", StringType()),
])
CUSTOMER_CASTS = {"id": None, "email": None, "full_name": None, "country": None, "balance": "decimal(12,2)",
                  "tier": None, "updated_at": "micros", "phone": None}

ORDER_ROW = StructType([
    StructField("id", LongType()), StructField("customer_id", LongType()), StructField("status", StringType()),
    StructField("amount", StringType()), StructField("created_at", LongType()), StructField("updated_at", LongType()),
])
ORDER_CASTS = {"id": None, "customer_id": None, "status": None, "amount": "decimal(18,2)",
               "created_at": "micros", "updated_at": "micros"}

INVOICE_ROW = StructType([
    StructField("id", LongType()), StructField("order_id", LongType()), StructField("total", StringType()),
    StructField("issued_at", LongType()),
])
INVOICE_CASTS = {"id": None, "order_id": None, "total": "decimal(18,2)", "issued_at": "micros"}
