"""The order migration: legacy order table -> migrated order table.

Jobs that reconcile the two tables by key, compare aggregates, samples,
categorical domains and whole rows, move legacy rows into the migrated shape
from the migration metadata, backfill a range month by month with an audit,
and enrich or calendar-filter the legacy orders.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import reconcile as rc
from tarn.operators.analytics import calendar, enrich_lookup
from tarn.operators.governance import model_spec
from tarn.session import work_path
from tarn.sources.files import drop_partitions, overwrite_partitions, stage
from tarn.sources.tables import load

log = logging.getLogger(__name__)

KEY = ["order_id"]
COMPARED = ["customer_ref", "order_amount", "item_count", "region", "ordered_at"]
MIGRATION_MODEL = "orders_migrated"

# Region codes of the legacy system and their names (a static seed table).
REGION_SEED = [
    ("EMEA", "Europe, Middle East and Africa"),
    ("APAC", "Asia Pacific"),
    ("AMER", "Americas"),
    ("LATAM", "Latin America"),
]


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, root, "legacy_orders"), load(spark, root, "migrated_orders")


def orders_migration_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keyed reconciliation: one-sided and mismatched orders with old/new values and match flags."""
    return rc.reconcile_with_summary(*_sides(spark, root), KEY, COMPARED)[0]


_JOINED_SQL = """
WITH o AS (SELECT * FROM legacy_orders WHERE order_id IS NOT NULL),
     n AS (SELECT * FROM migrated_orders WHERE ORDER_ID IS NOT NULL),
j AS (
  SELECT coalesce(o.order_id, n.ORDER_ID) AS order_id,
         CASE WHEN o.order_id IS NOT NULL AND n.ORDER_ID IS NOT NULL THEN 'MATCH_IN_BOTH'
              WHEN o.order_id IS NOT NULL THEN 'ONLY_IN_OLD' ELSE 'ONLY_IN_NEW' END AS existence_status,
         o.customer_ref AS old_customer_ref, n.CUSTOMER_REF AS new_customer_ref,
         o.customer_ref IS NOT DISTINCT FROM n.CUSTOMER_REF AS customer_ref_match_status,
         o.order_amount AS old_order_amount, n.ORDER_AMOUNT AS new_order_amount,
         o.order_amount IS NOT DISTINCT FROM n.ORDER_AMOUNT AS order_amount_match_status,
         o.item_count AS old_item_count, n.ITEM_COUNT AS new_item_count,
         CAST(o.item_count AS BIGINT) IS NOT DISTINCT FROM n.ITEM_COUNT AS item_count_match_status,
         o.region AS old_region, n.REGION AS new_region,
         o.region IS NOT DISTINCT FROM n.REGION AS region_match_status,
         o.ordered_at AS old_ordered_at, n.ORDERED_AT AS new_ordered_at,
         o.ordered_at IS NOT DISTINCT FROM n.ORDERED_AT AS ordered_at_match_status
  FROM o FULL OUTER JOIN n ON o.order_id = n.ORDER_ID),
d AS (
  SELECT *, CASE WHEN existence_status = 'MATCH_IN_BOTH' THEN NOT (customer_ref_match_status
              AND order_amount_match_status AND item_count_match_status AND region_match_status
              AND ordered_at_match_status) ELSE false END AS any_data_mismatch
  FROM j)
"""

ORDERS_MIGRATION_DIFF_SQL = _JOINED_SQL + """
SELECT * FROM d WHERE existence_status <> 'MATCH_IN_BOTH' OR any_data_mismatch
"""


def orders_migration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Six reconciliation counts for the order migration, from one join."""
    return rc.reconcile_with_summary(*_sides(spark, root), KEY, COMPARED)[1]


ORDERS_MIGRATION_SUMMARY_SQL = _JOINED_SQL + """
SELECT (SELECT count(*) FROM legacy_orders) AS total_rows_old_table,
       (SELECT count(*) FROM migrated_orders) AS total_rows_new_table,
       count(*) FILTER (WHERE existence_status = 'MATCH_IN_BOTH') AS rows_in_both_by_pk,
       count(*) FILTER (WHERE existence_status = 'ONLY_IN_OLD') AS rows_only_in_old_table,
       count(*) FILTER (WHERE existence_status = 'ONLY_IN_NEW') AS rows_only_in_new_table,
       count(*) FILTER (WHERE existence_status = 'MATCH_IN_BOTH' AND any_data_mismatch)
         AS rows_in_both_with_data_mismatches
FROM d
"""


def reconcile_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Row count and sum/min/max/avg of the numeric columns shared by legacy and migrated orders."""
    old, new = _sides(spark, root)
    return rc.reconcile_aggregates(old, new)


def _agg_sql(table: str, cols: list[str]) -> str:
    parts = [f"SELECT 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS DOUBLE) AS v FROM {table}"]
    for c in cols:
        for m in ("sum", "min", "max", "avg"):
            parts.append(f"SELECT '{m}', '{c}', CAST({m}({c}) AS DOUBLE) FROM {table}")
    return " UNION ALL ".join(parts)


RECONCILE_AGGREGATES_SQL = f"""
WITH o AS ({_agg_sql('legacy_orders', ['order_id', 'order_amount', 'item_count'])}),
     n AS ({_agg_sql('migrated_orders', ['order_id', 'order_amount', 'item_count'])})
SELECT o.metric, o.column_name, o.v AS old_value, n.v AS new_value,
       CASE WHEN o.v IS NULL AND n.v IS NULL THEN true
            ELSE coalesce(abs(o.v - n.v) <= 1e-9 * greatest(abs(o.v), abs(n.v)), false) END AS matches
FROM o JOIN n ON o.metric = n.metric AND o.column_name IS NOT DISTINCT FROM n.column_name
"""


def spot_check_sample(spark: SparkSession, root: str) -> DataFrame:
    """Keyed diff of the orders whose id is 3 modulo 10, picked the same way on both sides."""
    old, new = _sides(spark, root)
    diff = rc.spot_check(old, new, KEY, COMPARED, sample=rc.modulo_sample(10, 3))
    return diff.select("order_id", "existence_status", "old_order_amount", "new_order_amount",
                       "order_amount_match_status", "any_data_mismatch")


SPOT_CHECK_SAMPLE_SQL = _JOINED_SQL + """
SELECT order_id, existence_status, old_order_amount, new_order_amount, order_amount_match_status,
       any_data_mismatch
FROM d WHERE (existence_status <> 'MATCH_IN_BOTH' OR any_data_mismatch) AND order_id % 10 = 3
"""


def _renames(spark: SparkSession, root: str) -> dict[str, str]:
    """Old column name -> new name, from the migration spec's previous column names."""
    spec = model_spec(load(spark, root, "model_specs"), MIGRATION_MODEL)
    return {(f["previous_column_name"] or f["name"]).lower(): f["name"].lower() for f in spec["fields"]}


def domain_diff(spark: SparkSession, root: str, columns=("region", "status")) -> DataFrame:
    """Categorical values of region and status found on one side of the migration only."""
    old, new = _sides(spark, root)
    renames = _renames(spark, root)
    return rc.domain_diff(old, new, {c: renames.get(c, c) for c in columns})


DOMAIN_DIFF_SQL = """
WITH o AS (SELECT DISTINCT 'region' AS column_name, region AS column_value FROM legacy_orders WHERE region IS NOT NULL
           UNION SELECT DISTINCT 'status', status FROM legacy_orders WHERE status IS NOT NULL),
     n AS (SELECT DISTINCT 'region' AS column_name, REGION AS column_value FROM migrated_orders WHERE REGION IS NOT NULL
           UNION SELECT DISTINCT 'status', ORDER_STATUS FROM migrated_orders WHERE ORDER_STATUS IS NOT NULL)
SELECT *, 'ONLY_IN_OLD' AS side FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
UNION ALL
SELECT *, 'ONLY_IN_NEW' AS side FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
"""


def full_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keyless multiset comparison of legacy and migrated orders over the shared columns."""
    old, new = _sides(spark, root)
    cols = {"order_id": None, "customer_ref": None, "order_amount": "decimal(12,2)", "item_count": "bigint",
            "region": None, "ordered_at": None}
    return rc.full_diff(old, new, cols)


FULL_ROW_DIFF_SQL = """
WITH o AS (SELECT order_id, customer_ref, CAST(order_amount AS DECIMAL(12,2)) AS order_amount,
                  CAST(item_count AS BIGINT) AS item_count, region, ordered_at FROM legacy_orders),
     n AS (SELECT ORDER_ID, CUSTOMER_REF, ORDER_AMOUNT, ITEM_COUNT, REGION, ORDERED_AT FROM migrated_orders)
SELECT 'ONLY_IN_OLD' AS side, * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)
UNION ALL
SELECT 'ONLY_IN_NEW' AS side, * FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
"""


def _migrate(spark: SparkSession, root: str, legacy: DataFrame) -> DataFrame:
    spec = model_spec(load(spark, root, "model_specs"), MIGRATION_MODEL)
    return rc.apply_migration(legacy, spec["fields"], spec["added_columns"], spec["deleted_columns"])


def apply_migration_spec(spark: SparkSession, root: str) -> DataFrame:
    """Legacy orders in the migrated shape, per the migration metadata (renames, casts, added columns)."""
    return _migrate(spark, root, load(spark, root, "legacy_orders"))


APPLY_MIGRATION_SPEC_SQL = """
SELECT order_id, customer_ref, CAST(order_amount AS DECIMAL(12,2)) AS order_amount,
       CAST(item_count AS BIGINT) AS item_count, status AS order_status, region, ordered_at,
       CAST(NULL AS TIMESTAMPTZ) AS migrated_at
FROM legacy_orders
"""


def _month(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def backfill_range(spark: SparkSession, root: str, start=dt.date(2025, 7, 1), end=dt.date(2025, 9, 1)) -> DataFrame:
    """Reload [start, end) of the migrated orders from the legacy table, one calendar month per batch.

    The target is held partitioned by month.  Each batch replaces its month's partition with the source rows of
    the range and the target rows of the month outside it, so a rerun gives the same table.  Each batch is audited after loading.
    """
    target = rc.lower_names(load(spark, root, "migrated_orders"))
    source = _migrate(spark, root, load(spark, root, "legacy_orders"))
    cols = source.columns
    path = work_path(spark, "orders_backfill")
    target.select(*cols).withColumn("batch", _month("ordered_at")).write.partitionBy("batch").parquet(path)
    month = dt.date(start.year, start.month, 1)
    while month < end:
        nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        lo, hi = max(month, start), min(nxt, end)
        batch = source.where((F.col("ordered_at") >= F.lit(lo).cast("timestamp"))
                             & (F.col("ordered_at") < F.lit(hi).cast("timestamp")))
        label = month.strftime("%Y-%m")
        inside = (F.col("ordered_at") >= F.lit(lo).cast("timestamp")) & (F.col("ordered_at") < F.lit(hi).cast("timestamp"))
        outside = spark.read.parquet(path).where((F.col("batch") == label) & ~inside)
        staged = stage(batch.withColumn("batch", F.lit(label)).unionByName(outside), "backfill_month")
        if staged.limit(1).count():
            overwrite_partitions(staged, path, ["batch"])
        else:
            drop_partitions(spark, path, spark.read.parquet(path), "batch", [label])
        loaded = spark.read.parquet(path).where((F.col("batch") == label) & inside)
        audit = rc.batch_counts(batch, loaded, lambda d: _month(d["ordered_at"])).collect()
        bad = [r for r in audit if not r["complete"]]
        if bad:
            raise RuntimeError(f"backfill batch {label} incomplete: {bad}")
        log.info("backfill batch %s loaded: %s", label, audit)
        month = nxt
    return spark.read.parquet(path).select(*cols)


BACKFILL_RANGE_SQL = """
SELECT order_id, customer_ref, order_amount, item_count, order_status, region, ordered_at, migrated_at FROM (
  SELECT ORDER_ID AS order_id, CUSTOMER_REF AS customer_ref, ORDER_AMOUNT AS order_amount, ITEM_COUNT AS item_count,
         ORDER_STATUS AS order_status, REGION AS region, ORDERED_AT AS ordered_at, MIGRATED_AT AS migrated_at
  FROM migrated_orders
  WHERE NOT (ORDERED_AT >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND ORDERED_AT < TIMESTAMPTZ '2025-09-01 00:00:00+00')
  UNION ALL
  SELECT order_id, customer_ref, CAST(order_amount AS DECIMAL(12,2)), CAST(item_count AS BIGINT), status, region,
         ordered_at, CAST(NULL AS TIMESTAMPTZ)
  FROM legacy_orders
  WHERE ordered_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND ordered_at < TIMESTAMPTZ '2025-09-01 00:00:00+00')
"""


def backfill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly batch: legacy rows against migrated rows, missing rows and a completeness flag."""
    old, new = _sides(spark, root)
    return rc.batch_counts(old, rc.lower_names(new), lambda d: _month(d["ordered_at"]))


BACKFILL_AUDIT_SQL = """
WITH s AS (SELECT strftime(ordered_at, '%Y-%m') AS batch, count(*) AS source_rows FROM legacy_orders GROUP BY 1),
     t AS (SELECT strftime(ORDERED_AT, '%Y-%m') AS batch, count(*) AS target_rows FROM migrated_orders GROUP BY 1)
SELECT coalesce(s.batch, t.batch) AS batch, coalesce(source_rows, 0) AS source_rows,
       coalesce(target_rows, 0) AS target_rows, coalesce(source_rows, 0) - coalesce(target_rows, 0) AS missing_rows,
       coalesce(source_rows, 0) = coalesce(target_rows, 0) AS complete
FROM s FULL OUTER JOIN t ON s.batch = t.batch
"""


def enrich_with_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Legacy orders with the region name from a static seed (left join; rows never dropped)."""
    seed = spark.createDataFrame(REGION_SEED, "code string, region_name string")
    orders = load(spark, root, "legacy_orders").select("order_id", "region")
    return enrich_lookup(orders, seed, F.col("region") == F.col("code")).select("order_id", "region", "region_name")


ENRICH_WITH_LOOKUP_SQL = """
SELECT o.order_id, o.region, s.region_name
FROM legacy_orders o LEFT JOIN (VALUES ('EMEA', 'Europe, Middle East and Africa'), ('APAC', 'Asia Pacific'),
                                       ('AMER', 'Americas'), ('LATAM', 'Latin America')) s(code, region_name)
  ON o.region = s.code
"""


def date_dimension_filter(spark: SparkSession, root: str) -> DataFrame:
    """Legacy orders placed on a weekend, through a join with a calendar dimension."""
    cal = calendar(spark, dt.date(2025, 1, 1), dt.date(2026, 12, 31))
    orders = load(spark, root, "legacy_orders").withColumn("order_date", F.to_date("ordered_at"))
    j = orders.join(F.broadcast(cal.where("is_weekend")), orders.order_date == cal.date)
    return j.select("order_id", "order_date", "day_name", "iso_week", "order_amount")


DATE_DIMENSION_FILTER_SQL = """
SELECT order_id, CAST(ordered_at AS DATE) AS order_date, dayname(CAST(ordered_at AS DATE)) AS day_name,
       CAST(weekofyear(CAST(ordered_at AS DATE)) AS INTEGER) AS iso_week, order_amount
FROM legacy_orders
WHERE isodow(CAST(ordered_at AS DATE)) IN (6, 7)
  AND CAST(ordered_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
"""


def backfill_batches_report(spark: SparkSession, root: str, start=dt.date(2025, 7, 1),
                            end=dt.date(2025, 9, 1)) -> DataFrame:
    """Per monthly batch of the backfill range: target rows it replaces, source rows it loads, and the
    net change in the target's row count."""
    target = rc.lower_names(load(spark, root, "migrated_orders"))
    source = load(spark, root, "legacy_orders")
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_range = lambda d: (d["ordered_at"] >= lo) & (d["ordered_at"] < hi)
    counts = rc.batch_counts(source.where(in_range(source)), target.where(in_range(target)),
                             lambda d: _month(d["ordered_at"]))
    return counts.select("batch", F.col("target_rows").alias("rows_replaced"),
                         F.col("source_rows").alias("rows_loaded"),
                         (F.col("source_rows") - F.col("target_rows")).alias("net_change"))


BACKFILL_BATCHES_REPORT_SQL = """
WITH s AS (SELECT strftime(ordered_at, '%Y-%m') AS batch, count(*) AS n FROM legacy_orders
           WHERE ordered_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND ordered_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' GROUP BY 1),
     t AS (SELECT strftime(ORDERED_AT, '%Y-%m') AS batch, count(*) AS n FROM migrated_orders
           WHERE ORDERED_AT >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND ORDERED_AT < TIMESTAMPTZ '2025-09-01 00:00:00+00' GROUP BY 1)
SELECT coalesce(s.batch, t.batch) AS batch, coalesce(t.n, 0) AS rows_replaced, coalesce(s.n, 0) AS rows_loaded,
       coalesce(s.n, 0) - coalesce(t.n, 0) AS net_change
FROM s FULL OUTER JOIN t ON s.batch = t.batch
"""
