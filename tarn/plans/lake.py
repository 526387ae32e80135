"""Jobs over the lake object listing (``lake_files``): storage audit, size labels,
lifecycle actions, vacuum candidates and small-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.sizes import format_size
from tarn.operators import layout
from tarn.sources.tables import load


def _files(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "lake_files")


def storage_audit_largest_tables(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` largest catalog tables by live bytes, with format, last change and file count."""
    return layout.largest_tables(layout.storage_inventory(_files(spark, root)), n)


def size_sql(col: str) -> str:
    """DuckDB expression of the size label, in whole-number (HUGEINT) arithmetic."""
    units = ["B", "KB", "MB", "GB", "TB", "PB"]
    d = "CASE " + " ".join(f"WHEN {col} >= {1024 ** i} THEN CAST({1024 ** i} AS HUGEINT)"
                           for i in range(5, 0, -1)) + " ELSE CAST(1 AS HUGEINT) END"
    unit = "CASE " + " ".join(f"WHEN {col} >= {1024 ** i} THEN '{units[i]}'" for i in range(5, 0, -1)) + " ELSE 'B' END"
    s = f"(CAST({col} AS HUGEINT) * 100)"
    q0 = f"({s} // ({d}))"
    rem = f"({s} % ({d}))"
    cents = f"(CASE WHEN 2 * {rem} > ({d}) OR (2 * {rem} = ({d}) AND {q0} % 2 = 1) THEN {q0} + 1 ELSE {q0} END)"
    return (f"CASE WHEN {col} IS NULL THEN 'N/A' ELSE CAST({cents} // 100 AS VARCHAR) || '.' || "
            f"lpad(CAST({cents} % 100 AS VARCHAR), 2, '0') || ' ' || ({unit}) END")


STORAGE_AUDIT_LARGEST_TABLES_SQL = f"""
WITH live AS (SELECT * FROM lake_files WHERE removed_at IS NULL AND size_bytes IS NOT NULL
              AND table_type <> 'VIEW' AND lower(schema_name) <> 'information_schema'),
fmt AS (SELECT catalog_name, schema_name, table_name, table_format, count(*) AS n FROM live GROUP BY ALL),
best AS (SELECT catalog_name, schema_name, table_name, table_format FROM (
           SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                        ORDER BY n DESC, table_format NULLS FIRST) AS rn FROM fmt) WHERE rn = 1),
t AS (SELECT catalog_name, schema_name, table_name, max(modified_at) AS lastModified,
             CAST(sum(size_bytes) AS BIGINT) AS sizeInBytes, count(*) AS numFiles FROM live GROUP BY ALL)
SELECT t.catalog_name AS catalog, t.schema_name AS schema, t.table_name AS "table", best.table_format AS format,
       lastModified, sizeInBytes, {size_sql('sizeInBytes')} AS sizeReadable, numFiles
FROM t JOIN best USING (catalog_name, schema_name, table_name)
ORDER BY sizeInBytes DESC, catalog, schema, "table" LIMIT 100
"""


def format_size_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every object's size rendered as a base-1024 label."""
    files = _files(spark, root)
    return files.select("object_path", "size_bytes", format_size(F.col("size_bytes")).alias("size_readable"))


FORMAT_SIZE_LABELS_SQL = f"""
SELECT object_path, size_bytes, {size_sql('size_bytes')} AS size_readable FROM lake_files
"""


def lifecycle_actions(spark: SparkSession, root: str, as_of=layout.AS_OF) -> DataFrame:
    """Per object: its age in days and its lifecycle action (expire raw, archive processed, keep)."""
    return layout.lifecycle_actions(_files(spark, root), as_of)


LIFECYCLE_ACTIONS_SQL = """
WITH a AS (SELECT object_path, storage_class,
                  CASE WHEN starts_with(object_path, bucket || '/') THEN substr(object_path, length(bucket) + 2)
                       ELSE object_path END AS prefix,
                  CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(modified_at)) / 86400000000.0)
                       AS INTEGER) AS age_days
           FROM lake_files)
SELECT object_path, age_days,
       CASE WHEN starts_with(prefix, 'raw/') AND age_days >= 90 THEN 'expire'
            WHEN starts_with(prefix, 'processed/') AND age_days >= 180
                 AND NOT coalesce(storage_class = 'GLACIER', false) THEN 'archive'
            ELSE 'keep' END AS action
FROM a
"""


def vacuum_candidates(spark: SparkSession, root: str, as_of=layout.AS_OF, retain_hours: int = 168) -> DataFrame:
    """Unreferenced files removed before the retention window: safe to delete."""
    return layout.vacuum_candidates(_files(spark, root), as_of, retain_hours)


VACUUM_CANDIDATES_SQL = """
SELECT object_path, catalog_name, schema_name, table_name, size_bytes, removed_at FROM lake_files
WHERE removed_at IS NOT NULL AND removed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 168 HOURS
"""


def small_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Compaction candidates: table partitions with ten or more live files under 32 MiB."""
    return layout.small_file_report(_files(spark, root))


SMALL_FILE_REPORT_SQL = """
SELECT catalog_name, schema_name, table_name, partition_path, count(*) AS files,
       count(*) FILTER (WHERE size_bytes < 33554432) AS small_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 33554432), 0) AS BIGINT) AS small_bytes
FROM lake_files WHERE removed_at IS NULL AND size_bytes IS NOT NULL AND table_type <> 'VIEW'
GROUP BY ALL HAVING count(*) FILTER (WHERE size_bytes < 33554432) >= 10
"""


def storage_by_zone(spark: SparkSession, root: str, small_bytes: int = layout.SMALL_FILE_BYTES) -> DataFrame:
    """Live bytes and files per lake zone (first path part after the bucket) and storage class,
    with the share of small files: the input for sizing lifecycle and compaction rules."""
    files = layout.live_files(_files(spark, root))
    prefix = F.when(F.col("object_path").startswith(F.concat(F.col("bucket"), F.lit("/"))),
                    F.expr("substring(object_path, length(bucket) + 2)")).otherwise(F.col("object_path"))
    zone = F.substring_index(prefix, "/", 1)
    g = files.groupBy(zone.alias("zone"), "storage_class").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(F.col("size_bytes") < F.lit(small_bytes)).alias("small_files"))
    return g.withColumn("small_share", (F.col("small_files") / F.col("files")).cast("double"))


STORAGE_BY_ZONE_SQL = """
SELECT split_part(CASE WHEN starts_with(object_path, bucket || '/') THEN substr(object_path, length(bucket) + 2)
                       ELSE object_path END, '/', 1) AS zone,
       storage_class, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size_bytes < 33554432) AS small_files,
       count(*) FILTER (WHERE size_bytes < 33554432) / count(*) AS small_share
FROM lake_files WHERE removed_at IS NULL AND size_bytes IS NOT NULL AND table_type <> 'VIEW'
GROUP BY 1, 2
"""
