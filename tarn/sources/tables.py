"""Table loading: one Parquet dataset per table name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Reading through the Parquet source keeps projection and filter pushdown:
    callers select and filter afterwards and Catalyst pushes both into the
    scan.
    """
    configure(spark)
    return spark.read.parquet(table_path(root, name))
