"""Lake layout and lifecycle: Z-order clustering, storage inventory, lifecycle labels,
vacuum candidates and compaction candidates, all over a listing of lake objects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.sizes import format_size
from tarn.operators.common import ts_lit

SMALL_FILE_BYTES = 32 * 1024 * 1024

# Lifecycle rules: (path prefix, minimum age in days, action, storage class that already satisfies it).
LIFECYCLE_RULES = [
    ("raw/", 90, "expire", None),
    ("processed/", 180, "archive", "GLACIER"),
]


STRING_RANGES = 256
SAMPLED_STRINGS = 20_000


def _string_range(df: DataFrame, col: str) -> Column:
    """Number of the range a string falls in; the ranges split a bounded sample of the values evenly.

    Values that share a long prefix are still told apart.  The sample only decides where rows lie.
    """
    seen = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(F.xxhash64(col)).limit(SAMPLED_STRINGS)
    values = sorted((r[0] for r in seen.collect()), key=lambda v: v.encode("utf-8"))
    bounds = [values[i * len(values) // STRING_RANGES] for i in range(1, STRING_RANGES)] if values else [""] * (STRING_RANGES - 1)
    steps = F.array(*(F.lit(STRING_RANGES >> k) for k in range(1, STRING_RANGES.bit_length())))
    ranges = F.array(*map(F.lit, bounds))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.element_at(ranges, at + step) <= F.col(col), at + step).otherwise(at))


def _scaled_bits(df: DataFrame, col: str, bits: int) -> Column:
    """Map a column to an integer in [0, 2^bits) that preserves its order."""
    t = df.schema[col].dataType.typeName()
    top = (1 << bits) - 1
    if t == "string":
        return F.shiftleft(_string_range(df, col).cast("long"), bits - (STRING_RANGES.bit_length() - 1))
    x = F.unix_micros(F.col(col)) if t in ("timestamp", "timestamp_ntz") else F.col(col).cast("double")
    lo_hi = df.agg(F.min(x), F.max(x)).first()
    lo, hi = lo_hi[0], lo_hi[1]
    if lo is None or hi == lo:
        return F.lit(0).cast("long")
    scaled = F.floor((x - F.lit(lo)) / F.lit(float(hi - lo)) * F.lit(top))
    return F.coalesce(scaled, F.lit(0)).cast("long")


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 20) -> Column:
    """Morton key: the bits of each column's order-preserving integer, interleaved (JVM-side)."""
    parts = [_scaled_bits(df, c, bits) for c in columns]
    k = len(parts)
    key = F.lit(0).cast("long")
    for b in range(bits):
        for j, p in enumerate(parts):
            bit = F.shiftright(p, b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * k + j))
    return key


def zorder(df: DataFrame, columns: Sequence[str], partitions: int | None = None, bits: int = 20) -> DataFrame:
    """Cluster rows along a Z-curve of ``columns`` so each file covers a compact box of values.

    Rows are range-partitioned on the Morton key (each task, hence each file,
    gets a contiguous key range) and sorted within the partition.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("zorder_key", zorder_key(df, columns, bits))
    return keyed.repartitionByRange(n, "zorder_key").sortWithinPartitions("zorder_key")


def live_files(files: DataFrame) -> DataFrame:
    """Files still referenced by a table version, with a readable size, excluding views."""
    return files.where(F.col("removed_at").isNull() & F.col("size_bytes").isNotNull()
                       & (F.col("table_type") != F.lit("VIEW")))


def storage_inventory(files: DataFrame) -> DataFrame:
    """Per catalog table: format (most frequent), last change, bytes, readable size, file count.

    Views and ``information_schema`` are skipped; only live, sized files count.
    Files are first reduced per (table, format) and then per table, both as
    partial aggregates.
    """
    live = live_files(files).where(F.lower(F.col("schema_name")) != F.lit("information_schema"))
    keys = ["catalog_name", "schema_name", "table_name"]
    per_fmt = live.groupBy(*keys, "table_format").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b"), F.max("modified_at").alias("m"))
    per_table = per_fmt.groupBy(*keys).agg(
        F.min_by("table_format", F.struct((-F.col("n")).alias("neg_n"), F.col("table_format"))).alias("format"),
        F.max("m").alias("lastModified"), F.sum("b").cast("long").alias("sizeInBytes"),
        F.sum("n").cast("long").alias("numFiles"))
    return per_table.select(
        F.col("catalog_name").alias("catalog"), F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table"), "format", "lastModified", "sizeInBytes",
        format_size(F.col("sizeInBytes")).alias("sizeReadable"), "numFiles")


def largest_tables(inventory: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` tables by bytes, ties broken by catalog, schema, table."""
    return inventory.orderBy(F.desc("sizeInBytes"), "catalog", "schema", "table").limit(n)


def age_days(ts: Column, as_of) -> Column:
    """Whole days from ``ts`` to ``as_of``, rounded down."""
    micros = F.unix_micros(ts_lit(as_of)) - F.unix_micros(ts)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def lifecycle_actions(files: DataFrame, as_of, rules=LIFECYCLE_RULES) -> DataFrame:
    """Label each object ``expire``, ``archive`` or ``keep`` by its path prefix (after the bucket) and age."""
    prefix = F.when(F.col("object_path").startswith(F.concat(F.col("bucket"), F.lit("/"))),
                    F.expr("substring(object_path, length(bucket) + 2)")).otherwise(F.col("object_path"))
    age = age_days(F.col("modified_at"), as_of)
    action = F.lit("keep")
    for pfx, days, name, done_class in reversed(rules):
        cond = prefix.startswith(pfx) & (age >= days)
        if done_class:
            cond = cond & ~F.coalesce(F.col("storage_class") == F.lit(done_class), F.lit(False))
        action = F.when(cond, F.lit(name)).otherwise(action)
    return files.select("object_path", age.alias("age_days"), action.alias("action"))


def vacuum_candidates(files: DataFrame, as_of, retain_hours: int = 168) -> DataFrame:
    """Files no longer referenced by any table version and removed before the retention window."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(retain_hours)} HOURS")
    return files.where(F.col("removed_at").isNotNull() & (F.col("removed_at") < cutoff)).select(
        "object_path", "catalog_name", "schema_name", "table_name", "size_bytes", "removed_at")


def small_file_report(files: DataFrame, small_bytes: int = SMALL_FILE_BYTES, min_small: int = 10) -> DataFrame:
    """Table partitions with at least ``min_small`` live files below ``small_bytes``."""
    live = live_files(files)
    small = F.col("size_bytes") < F.lit(small_bytes)
    g = live.groupBy("catalog_name", "schema_name", "table_name", "partition_path").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(small).alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0)).cast("long").alias("small_bytes"))
    return g.where(F.col("small_files") >= min_small).select(
        "catalog_name", "schema_name", "table_name", "partition_path", "files", "small_files", "small_bytes")


AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
