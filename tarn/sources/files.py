"""Writing lake files: formats and codecs, partition layouts, file sizing, sorting and compaction.

Every writer goes through ``DataFrameWriter`` or Spark SQL DML.  Partition
replacement uses dynamic partition overwrite; a partition that must become
empty is dropped with a static ``INSERT OVERWRITE ... PARTITION`` of no rows,
because a dynamic overwrite with no rows for a partition leaves it intact.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import work_path

FORMATS = ("parquet", "orc", "json", "csv", "avro")


def write_files(df: DataFrame, path: str, fmt: str = "parquet", compression: str = "snappy",
                mode: str = "overwrite", **options) -> str:
    """Write ``df`` as Parquet, ORC, JSON lines, CSV or Avro with a codec (snappy, zstd, gzip ...)."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    w = df.write.mode(mode).format(fmt).option("compression", compression)
    if fmt == "csv":
        options.setdefault("header", "true")
    if fmt == "json":
        options.setdefault("ignoreNullFields", "false")
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
    return path


def read_files(spark: SparkSession, path: str, fmt: str, schema=None, **options) -> DataFrame:
    """Schema-on-read over JSON lines, headed CSV, Parquet or ORC."""
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        options.setdefault("header", "true")
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def with_date_parts(df: DataFrame, date_col: str, parts: Sequence[str] = ("year", "month")) -> DataFrame:
    """Add calendar parts (year, month, day) of a date column as integer columns."""
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return df.withColumns({p: fns[p](F.col(date_col)).cast("int") for p in parts})


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                      mode: str = "overwrite", max_records_per_file: int | None = None,
                      sort_by: Sequence[str | Column] = ()) -> str:
    """Directory-partitioned write.

    Rows of one partition value are brought together before the write, so each
    task writes few files; a large value is split over several tasks by its
    size.  With ``sort_by`` rows are range-partitioned on the partition and
    sort columns, and those of every file are sorted by ``(by..., sort_by...)``.
    """
    if sort_by:
        keys = [F.col(c) for c in by] + [F.col(c) if isinstance(c, str) else c for c in sort_by]
        n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        laid = df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
    else:
        laid = df.hint("rebalance", *by)
    w = laid.write.mode(mode).format(fmt).partitionBy(*by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.save(path)
    return path


def write_sorted(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str | Column],
                 fmt: str = "parquet") -> str:
    """Write partitioned by ``partition_by`` with rows sorted by ``sort_by`` inside every file.

    Shuffle first (range partitioning on partition and sort keys), then sort
    within each task, so the promised order survives to the files.
    """
    return write_partitioned(df, path, partition_by, fmt=fmt, sort_by=sort_by)


def sized_file_count(rows: int, target_bytes: int = 128 * 1024 * 1024, avg_row_bytes: int = 200) -> int:
    """Number of files for ``rows`` rows of ``avg_row_bytes`` at ``target_bytes`` each; at least one."""
    return max(1, math.floor(rows * avg_row_bytes / target_bytes))


def write_sized(df: DataFrame, path: str, target_bytes: int = 128 * 1024 * 1024, avg_row_bytes: int = 200,
                files: int | None = None, fmt: str = "parquet") -> int:
    """Write ``df`` as exactly ``files`` files, or as many as its size estimate asks for.

    The estimate counts the rows once (a single aggregate) and does not move
    the data; the write then round-robins rows over the file count.
    """
    n = files if files is not None else sized_file_count(df.count(), target_bytes, avg_row_bytes)
    df.repartition(n).write.mode("overwrite").format(fmt).save(path)
    return n


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def in_partitions(column: str, values: Iterable) -> Column:
    """Whether a row lies in one of the partitions ``values``; None stands for the partition of null."""
    values = list(values)
    dated = F.col(column).isin([v for v in values if v is not None])
    return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(dated)


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, size) of the data files below ``path`` (hidden and marker files skipped)."""
    fs, jpath = _fs(spark, path)
    out = []
    if not fs.exists(jpath):
        return out
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), st.getLen()))
    return out


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partitions(spark: SparkSession, path: str, schema_df: DataFrame, column: str, values: Iterable) -> None:
    """Remove whole partitions ``column=value`` of the table stored at ``path``.

    Runs ``INSERT OVERWRITE ... PARTITION (column=value)`` with no rows through
    a temporary external table over the path; Spark deletes the partition and
    writes nothing.  The temporary table is dropped afterwards (its files
    stay).
    """
    values = list(values)
    if not values:
        return
    name = f"tarn_tmp_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in schema_df.schema.fields if f.name != column]
    part_field = next(f for f in schema_df.schema.fields if f.name == column)
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + [part_field])
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        select_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {_partition_literal(v)}) "
                      f"SELECT {select_cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> str:
    """Replace exactly the partitions present in ``df``; other partitions stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
       .partitionBy(*by).save(path))
    return path


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts lineage (a rewrite may then replace the files it was computed from)
    and survives executor loss, unlike a local checkpoint.
    """
    spark = df.sparkSession
    p = work_path(spark, name)
    df.write.mode("overwrite").parquet(p)
    return spark.read.parquet(p)


def compact(spark: SparkSession, path: str, partition_col: str, values: Sequence,
            target_bytes: int = 128 * 1024 * 1024) -> dict:
    """Merge the small files of the chosen partitions into fewer files of at most ``target_bytes``.

    Only the chosen partitions are read (partition pruning) and rewritten
    (dynamic overwrite); other partitions' files stay as they are.  Rows are
    unchanged.  Returns the file counts before and after per partition.
    """
    files = list_data_files(spark, path)
    chosen = {str(v) for v in values}
    by_part: dict[str, list[int]] = {}
    for fpath, size in files:
        for seg in fpath.split("/"):
            if seg.startswith(partition_col + "="):
                val = seg.split("=", 1)[1]
                if val in chosen:
                    by_part.setdefault(val, []).append(size)
    report = {}
    if not by_part:
        return report
    table = spark.read.parquet(path)
    part_type = table.schema[partition_col].dataType.simpleString()
    picked = table.where(F.col(partition_col).cast("string").isin(list(by_part)))
    # a task for each output file; a tenth is left free, as files of equal row counts differ in size
    counts = {v: max(1, min(len(s), math.ceil(sum(s) / (0.9 * target_bytes)))) for v, s in by_part.items()}
    task, first = F.lit(0), 0
    for v, n in counts.items():
        task = F.when(F.col(partition_col).cast("string") == F.lit(v), first + F.pmod(F.monotonically_increasing_id(), F.lit(n))).otherwise(task)
        first += n
    staged = stage(picked.withColumn("__task", task.cast("int")), "compact")
    out = staged.repartitionById(first, F.col("__task")).drop("__task")
    out = out.withColumn(partition_col, F.col(partition_col).cast(part_type))
    overwrite_partitions(out, path, [partition_col])
    after = list_data_files(spark, path)
    for v in by_part:
        report[v] = (len(by_part[v]), sum(1 for f, _ in after if f"/{partition_col}={v}/" in f))
    return report


def register_table(spark: SparkSession, path: str, name: str) -> str:
    """Register the Parquet table at ``path`` as an external catalog table ``name`` (partitions discovered)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    except Exception:
        pass  # an unpartitioned table has no partitions to discover
    return name
