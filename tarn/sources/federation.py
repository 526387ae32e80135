"""Query across sources: lake files and relational databases as tables of one session.

A JDBC source is read in parallel: its partition column's bounds come from a
``min``/``max`` query pushed to the database, and Spark splits the range over
``numPartitions`` connections.  Filters on the resulting table are pushed into
the database's ``WHERE`` clause by Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_JDBC_PARTITIONS = 16


def read_jdbc(spark: SparkSession, url: str, dbtable: str, partition_column: str | None = None,
              num_partitions: int = DEFAULT_JDBC_PARTITIONS, fetch_size: int = 10_240, **options) -> DataFrame:
    """A database table read over JDBC, split into ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable).option("fetchsize", fetch_size)
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {dbtable}")
                  .options(**options).load().first())
        if bounds and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds["lo"])
                      .option("upperBound", bounds["hi"]).option("numPartitions", num_partitions))
    return reader.load()


def register_sources(spark: SparkSession, sources: dict[str, dict], prefix: str = "") -> dict[str, DataFrame]:
    """Register each source as a temporary view ``<prefix><name>``.

    A source is ``{"path": ..., "format": "parquet"}`` for lake files or
    ``{"jdbc": {"url": ..., "dbtable": ..., "partitionColumn": ...}}`` for a
    database table.
    """
    out = {}
    for name, spec in sources.items():
        if "jdbc" in spec:
            j = dict(spec["jdbc"])
            df = read_jdbc(spark, j.pop("url"), j.pop("dbtable"), j.pop("partitionColumn", None),
                           int(j.pop("numPartitions", DEFAULT_JDBC_PARTITIONS)), **j)
        else:
            df = spark.read.format(spec.get("format", "parquet")).load(spec["path"])
        df.createOrReplaceTempView(f"{prefix}{name}")
        out[name] = df
    return out
