"""Spreadsheet landing jobs over the pulled worksheet grids (``sheet_grids``).

Grids are landed as JSON-lines records keyed by normalized headers (or as
escaped payload strings), versioned by run date and grid; the stock-level
sheet is then read back through a declared schema and conformed to typed
rows in the processed zone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tarn.session import work_path
from tarn.sources import sheets
from tarn.sources.files import read_files, stage
from tarn.sources.tables import load

log = logging.getLogger(__name__)

STOCK_SHEET = "Stock levels"
STOCK_TYPES = {"sku": "string", "warehouse": "string", "qty_on_hand": "decimal(12,2)",
               "reorder_point": "decimal(12,2)", "last_count_date": "date"}


def _rows(spark: SparkSession, root: str, where=None) -> DataFrame:
    grids = load(spark, root, "sheet_grids")
    if where is not None:
        grids = grids.where(where)
    return sheets.grid_rows(grids)


def _records(rows: DataFrame) -> DataFrame:
    lineage = sheets.lineage_map(F.col("worksheet"), F.col("cell_range"), F.col("run_date"))
    return rows.select("grid_id", "row_number", "run_date",
                       sheets.record(F.col("keys"), F.col("key_positions"), F.col("row"), lineage).alias("record"))


def land_records(records: DataFrame, path: str) -> None:
    """Write one JSON object per line under ``run_date=<d>/grid_id=<id>``, replacing those folders.

    NULL cells stay JSON null and non-ASCII text is written unescaped.  The
    data row index travels as ``_row_number`` so a reader can key the lines.
    """
    data = F.map_filter(F.col("record"), lambda k, v: k != F.lit("_row_number"))
    line = F.to_json(F.map_concat(F.create_map(F.lit("_row_number"), F.col("row_number").cast("string")), data))
    out = records.select(F.date_format("run_date", "yyyy-MM-dd").alias("run_date"), "grid_id",
                         "row_number", line.alias("value"))
    (out.repartition("run_date", "grid_id").sortWithinPartitions("grid_id", "row_number")
        .select("run_date", "grid_id", "value").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "grid_id").text(path))


def sheet_grids_to_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Every data row of every pulled worksheet as a record map, landed as JSON lines."""
    grids = load(spark, root, "sheet_grids")
    skipped = sheets.skipped_grids(grids).collect()
    if skipped:
        log.warning("skipping %d grids without data rows: %s", len(skipped), [r["grid_id"] for r in skipped])
    records = stage(_records(sheets.grid_rows(grids)), "sheet_records")
    land_records(records, work_path(spark, "landed_sheets"))
    return records.select("grid_id", "row_number", "record")


def _payload_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root)
    return rows.select(
        "grid_id", "row_number", sheets.payload(F.col("header"), F.col("row")).alias("payload"),
        "worksheet", F.col("cell_range").alias("range"),
        F.concat(F.col("worksheet"), F.lit(".jsonl")).alias("file_name"),
        F.col("run_date").alias("date_of_file_transfer"))


def sheet_grids_to_payload_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Every data row as one escaped, '|'-joined payload string with lineage, landed as JSON lines."""
    out = _payload_rows(spark, root)
    path = work_path(spark, "landed_payloads")
    (out.withColumn("run_date", F.col("date_of_file_transfer")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
        .partitionBy("run_date").json(path))
    return out


def parse_sheet_payload(spark: SparkSession, root: str) -> DataFrame:
    """Landed payload strings split back into cells."""
    p = _payload_rows(spark, root)
    return p.select("grid_id", "row_number", sheets.parse_payload(F.col("payload")).alias("cells"))


def landed_sheet_rows_conform(spark: SparkSession, root: str) -> DataFrame:
    """Stock-level records read back through a declared schema and conformed to typed processed rows."""
    records = _records(_rows(spark, root, F.col("worksheet") == F.lit(STOCK_SHEET)))
    raw = work_path(spark, "landed_stock_levels")
    land_records(records, raw)
    declared = StructType([StructField("_row_number", StringType())]
                          + [StructField(k, StringType()) for k in STOCK_TYPES]
                          + [StructField("date_of_file_transfer", StringType()),
                             StructField("run_date", StringType()), StructField("grid_id", StringType())])
    landed = read_files(spark, raw, "json", schema=declared)
    out = landed.select(
        F.col("grid_id").cast("bigint").alias("grid_id"), F.col("_row_number").cast(IntegerType()).alias("row_number"),
        *sheets.conform_columns(STOCK_TYPES),
        F.to_date("date_of_file_transfer").alias("date_of_file_transfer"))
    processed = work_path(spark, "processed_stock_levels")
    out.write.mode("overwrite").parquet(processed)
    return spark.read.parquet(processed)
