"""Jobs over the change log of database ``shop`` (``change_log``, topic prefix ``shopdb``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tarn.operators.cdc import CHANGE_ORDER, apply_cdc, row_violations, schema_history
from tarn.session import work_path
from tarn.sources import cdc
from tarn.sources.files import stage
from tarn.sources.tables import load
from tarn.sources.topics import read_topic_stream
from tarn.streaming.sinks import land_new, read_keyed, run_available, upsert_batch

PREFIX = "shopdb"
SCHEMAS = ["public", "billing"]
TABLES = ["public.customers", "public.orders", "billing.invoices"]
CUSTOMERS = cdc.topic_name(PREFIX, "public", "customers")
ORDERS = cdc.topic_name(PREFIX, "public", "orders")
INVOICES = cdc.topic_name(PREFIX, "billing", "invoices")
CUSTOMER_COLUMNS = list(cdc.CUSTOMER_CASTS)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "change_log")


def route_cdc_topics(spark: SparkSession, root: str) -> DataFrame:
    """Change messages of the included schemas and tables, once per message."""
    return cdc.route_cdc(_log(spark, root), PREFIX, SCHEMAS, TABLES)


ROUTE_CDC_TOPICS_SQL = """
SELECT DISTINCT topic, topic_partition, msg_offset, split_part(topic, '.', 2) AS source_schema,
       split_part(topic, '.', 3) AS source_table
FROM change_log WHERE topic IN ('shopdb.public.customers', 'shopdb.public.orders', 'shopdb.billing.invoices')
"""


def _customer_changes(log: DataFrame) -> DataFrame:
    d = cdc.decode_cdc(log.where(F.col("topic") == CUSTOMERS), cdc.CUSTOMER_ROW)
    return d.select("topic_partition", "msg_offset", "op", *cdc.row_image(d, cdc.CUSTOMER_CASTS),
                    "lsn", "source_ts", "snapshot")


def decode_cdc_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Customer change messages as typed row values with operation and log position."""
    return _customer_changes(_log(spark, root).dropDuplicates(cdc.MESSAGE_ID))


def _json(path: str) -> str:
    return f"json_extract_string(msg_value, '$.payload.{path}')"


def _image(field: str) -> str:
    return f"coalesce({_json('after.' + field)}, {_json('before.' + field)})"


DECODE_CDC_ENVELOPE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM change_log
           WHERE topic = 'shopdb.public.customers')
SELECT topic_partition, msg_offset, {_json('op')} AS op,
       CAST(coalesce({_json('after.id')}, {_json('before.id')}) AS BIGINT) AS id,
       {_image('email')} AS email, {_image('full_name')} AS full_name, {_image('country')} AS country,
       TRY_CAST({_image('balance')} AS DECIMAL(12,2)) AS balance, {_image('tier')} AS tier,
       make_timestamp(CAST({_image('updated_at')} AS BIGINT)) AS updated_at, {_image('phone')} AS phone,
       CAST({_json('source.lsn')} AS BIGINT) AS lsn,
       epoch_ms(CAST({_json('source.ts_ms')} AS BIGINT)) AS source_ts,
       coalesce({_json('source.snapshot')} = 'true', false) AS snapshot
FROM m
"""


def cdc_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current customer table: the change log streamed and upserted per micro-batch, deletes applied.

    Each micro-batch adds its last change per id to the state table (deletes as tombstones, so an older change
    that arrives later cannot bring a deleted row back); reading it picks the last change of all.
    """
    stream = read_topic_stream(spark, root, "change_log")
    changes = _customer_changes(stream.where(F.col("topic") == CUSTOMERS))
    state = work_path(spark, "customers_state")
    checkpoint = work_path(spark, "customers_checkpoint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(state, batch, "id", CHANGE_ORDER)

    run_available(changes, checkpoint, sink=sink)
    current = read_keyed(spark, state, "id", CHANGE_ORDER)
    return current.where(F.col("op") != F.lit("d")).select(*CUSTOMER_COLUMNS)


def current_state_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same current customer table computed as one batch job."""
    changes = _customer_changes(_log(spark, root).dropDuplicates(cdc.MESSAGE_ID))
    return apply_cdc(changes, CUSTOMER_COLUMNS)


CDC_CURRENT_STATE_SQL = f"""
WITH d AS ({DECODE_CDC_ENVELOPE_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, source_ts DESC, msg_offset DESC) AS rn FROM d)
SELECT id, email, full_name, country, balance, tier, updated_at, phone FROM l WHERE rn = 1 AND op <> 'd'
"""

LANDED_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()), StructField("value", StringType()),
    StructField("year", StringType()), StructField("month", StringType()), StructField("day", StringType()),
])


def land_by_record_time(stream: DataFrame, path: str, checkpoint: str, topic_pattern: str,
                        flush_size: int = 1000, interval: str | None = None):
    """Land change messages as JSON under year=/month=/day= of their UTC arrival day.

    Copies of a message (same topic, partition and offset) share its arrival day, and only the first is landed,
    however late a message comes.  Files hold at most ``flush_size`` records; with ``interval`` a new
    micro-batch (and new files) starts at least that often.
    """
    kept = stream.where(F.col("topic").rlike(f"^(?:{topic_pattern})$"))
    out = kept.select(
        "topic", "topic_partition", "msg_offset", F.col("msg_value").alias("value"),
        F.date_format("broker_ts", "yyyy").alias("year"), F.date_format("broker_ts", "MM").alias("month"),
        F.date_format("broker_ts", "dd").alias("day"))
    sink = land_new(path, cdc.MESSAGE_ID, ["year", "month", "day"], LANDED_SCHEMA, "json",
                    {"maxRecordsPerFile": str(flush_size)})
    return run_available(out, checkpoint, sink=sink, interval=interval)


def cdc_land_by_record_time(spark: SparkSession, root: str) -> DataFrame:
    """The change topics landed as daily-partitioned JSON files, read back."""
    path = work_path(spark, "cdc_landing")
    checkpoint = work_path(spark, "cdc_landing_checkpoint")
    land_by_record_time(read_topic_stream(spark, root, "change_log"), path, checkpoint, r"shopdb\..*")
    landed = spark.read.schema(LANDED_SCHEMA).json(path)
    return landed.select("topic", "topic_partition", "msg_offset", "year", "month", "day", "value")


CDC_LAND_BY_RECORD_TIME_SQL = """
SELECT DISTINCT ON (topic, topic_partition, msg_offset) topic, topic_partition, msg_offset,
       strftime(broker_ts, '%Y') AS year, strftime(broker_ts, '%m') AS month, strftime(broker_ts, '%d') AS day,
       msg_value AS value
FROM change_log WHERE regexp_full_match(topic, 'shopdb\\..*')
"""


def cdc_orders_open_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per status from the order change log (deleted orders removed)."""
    log = _log(spark, root).where(F.col("topic") == ORDERS).dropDuplicates(cdc.MESSAGE_ID)
    d = cdc.decode_cdc(log, cdc.ORDER_ROW)
    changes = d.select("msg_offset", "op", "lsn", "source_ts", *cdc.row_image(d, cdc.ORDER_CASTS))
    current = apply_cdc(changes, ["status", "amount"])
    return current.groupBy("status").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("amount").cast("decimal(18,2)").alias("amount"))


CDC_ORDERS_OPEN_BY_STATUS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM change_log
           WHERE topic = 'shopdb.public.orders'),
d AS (SELECT CAST(coalesce({_json('after.id')}, {_json('before.id')}) AS BIGINT) AS id, {_json('op')} AS op,
             {_image('status')} AS status, TRY_CAST({_image('amount')} AS DECIMAL(18,2)) AS amount,
             CAST({_json('source.lsn')} AS BIGINT) AS lsn, CAST({_json('source.ts_ms')} AS BIGINT) AS ts, msg_offset
      FROM m),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, ts DESC, msg_offset DESC) AS rn FROM d)
SELECT status, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM l
WHERE rn = 1 AND op <> 'd' GROUP BY status
"""


def cdc_replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per change topic and arrival hour: messages and the mean and greatest lag, in seconds, between the
    source commit time and arrival at the broker (lag spikes show up as hours with a large maximum)."""
    log = _log(spark, root).where(F.col("topic").startswith(PREFIX + ".")).dropDuplicates(cdc.MESSAGE_ID)
    src_ms = F.get_json_object("msg_value", "$.payload.source.ts_ms").cast("long")
    lag = (F.unix_micros("broker_ts") - src_ms * 1000) / 1e6
    g = log.select("topic", F.date_trunc("hour", "broker_ts").alias("hour"), lag.alias("lag")).where(
        F.col("lag").isNotNull())
    return g.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("messages"), F.avg("lag").alias("mean_lag_s"),
                                          F.max("lag").alias("max_lag_s"))


CDC_REPLICATION_LAG_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM change_log WHERE starts_with(topic, 'shopdb.')),
l AS (SELECT topic, date_trunc('hour', broker_ts) AS hour,
             (epoch_us(broker_ts) - CAST(json_extract_string(msg_value, '$.payload.source.ts_ms') AS BIGINT) * 1000) / 1e6 AS lag
      FROM m)
SELECT topic, hour, count(*) AS messages, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s FROM l
WHERE lag IS NOT NULL GROUP BY 1, 2
"""


def validate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per change message of the included tables: whether its row fits the columns it declares, and why not.

    Invalid messages go to a quarantine table with their values and reasons.
    """
    topics = [cdc.topic_name(PREFIX, *t.split(".")) for t in TABLES]
    log = _log(spark, root).where(F.col("topic").isin(topics)).dropDuplicates(cdc.MESSAGE_ID)
    checked = stage(row_violations(log).withColumn("is_valid", F.size("reasons") == 0), "change_rows")
    checked.where("NOT is_valid").write.parquet(work_path(spark, "quarantine_change_rows"))
    return checked.select(*cdc.MESSAGE_ID, "is_valid", "reasons")


def source_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """How the columns of each replicated table changed over time."""
    return schema_history(_log(spark, root).dropDuplicates(cdc.MESSAGE_ID))


def _current(log: DataFrame, topic: str, row: StructType, casts: dict, values: list[str]) -> DataFrame:
    """Current rows of one replicated table."""
    d = cdc.decode_cdc(log.where(F.col("topic") == topic), row)
    return apply_cdc(d.select("msg_offset", "op", "lsn", "source_ts", *cdc.row_image(d, casts)), values)


def customer_revenue_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders and invoices with their amounts, from the three replicated tables, written as a table.

    Invoices are summed per order first, so an order with several of them counts once.  Orders without a customer
    share one row.
    """
    log = _log(spark, root)
    customers = _current(log, CUSTOMERS, cdc.CUSTOMER_ROW, cdc.CUSTOMER_CASTS, ["id", "email", "country"])
    orders = _current(log, ORDERS, cdc.ORDER_ROW, cdc.ORDER_CASTS, ["id", "customer_id", "amount"])
    invoices = _current(log, INVOICES, cdc.INVOICE_ROW, cdc.INVOICE_CASTS, ["order_id", "total"])
    billed = invoices.groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("total"))
    ordered = orders.join(billed, "id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("order_amount"), F.sum("invoices").alias("invoices"), F.sum("total").alias("invoiced_amount"))
    joined = customers.withColumnRenamed("id", "customer_id").join(ordered, "customer_id", "full_outer")
    count, amount = (lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)), (lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c))
    return stage(joined.select("customer_id", "email", "country", count("orders"), amount("order_amount"), count("invoices"), amount("invoiced_amount")), "customer_revenue")


def _current_sql(table: str, columns: str) -> str:
    return f"""
SELECT id, {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, ts DESC, msg_offset DESC) AS rn
  FROM (SELECT msg_value, msg_offset, CAST({_image('id')} AS BIGINT) AS id, {_json('op')} AS op,
               CAST({_json('source.lsn')} AS BIGINT) AS lsn, CAST({_json('source.ts_ms')} AS BIGINT) AS ts
        FROM change_log WHERE topic = 'shopdb.{table}') m) t
WHERE rn = 1 AND op <> 'd'"""


CUSTOMER_REVENUE_FROM_CHANGES_SQL = f"""
WITH c AS ({_current_sql('public.customers', f"{_image('email')} AS email, {_image('country')} AS country")}),
o AS ({_current_sql('public.orders', f"CAST({_image('customer_id')} AS BIGINT) AS customer_id, TRY_CAST({_image('amount')} AS DECIMAL(18,2)) AS amount")}),
i AS ({_current_sql('billing.invoices', f"CAST({_image('order_id')} AS BIGINT) AS order_id, TRY_CAST({_image('total')} AS DECIMAL(18,2)) AS total")}),
b AS (SELECT order_id, count(*) AS n, sum(total) AS total FROM i GROUP BY order_id),
r AS (SELECT customer_id, count(*) AS orders, sum(amount) AS order_amount, sum(n) AS invoices, sum(total) AS invoiced_amount
      FROM o LEFT JOIN b ON b.order_id = o.id GROUP BY customer_id)
SELECT coalesce(c.id, r.customer_id) AS customer_id, email, country, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(order_amount, 0) AS DECIMAL(18,2)) AS order_amount, CAST(coalesce(invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(invoiced_amount, 0) AS DECIMAL(18,2)) AS invoiced_amount
FROM c FULL JOIN r ON r.customer_id = c.id
"""
