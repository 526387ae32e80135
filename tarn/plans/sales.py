"""Sales analytics over the order star schema, and a query across two registered sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.analytics import avg_by, count_by
from tarn.sources.federation import register_sources
from tarn.sources.tables import load, table_path


def sales_count_by_region(spark: SparkSession, root: str, year: int = 1996) -> DataFrame:
    """Line sales per region for orders placed in ``year``.

    The year filter is a range on ``o_orderdate`` (pushed into the orders
    scan); nation and region are tiny dimensions that Spark broadcasts.
    """
    li = load(spark, root, "lineitem").select("l_orderkey")
    o = load(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderdate").where(
        (F.col("o_orderdate") >= F.lit(dt.datetime(year, 1, 1))) & (F.col("o_orderdate") < F.lit(dt.datetime(year + 1, 1, 1))))
    c = load(spark, root, "customer").select("c_custkey", "c_nationkey")
    n = load(spark, root, "nation").select("n_nationkey", "n_regionkey")
    r = load(spark, root, "region").select("r_regionkey", "r_name")
    j = (li.join(o, li.l_orderkey == o.o_orderkey).join(c, o.o_custkey == c.c_custkey)
         .join(n, c.c_nationkey == n.n_nationkey).join(r, n.n_regionkey == r.r_regionkey))
    return count_by(j, ["r_name"], name="sales")


SALES_COUNT_BY_REGION_SQL = """
SELECT r_name, count(*) AS sales
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY r_name
"""


def sales_avg_by_product(spark: SparkSession, root: str, p_type: str = "PROMO") -> DataFrame:
    """Per product of one type: its line count and average extended price."""
    li = load(spark, root, "lineitem").select("l_partkey", "l_extendedprice")
    p = load(spark, root, "part").select("p_partkey", "p_name", "p_type").where(F.col("p_type") == p_type)
    j = li.join(p, li.l_partkey == p.p_partkey)
    return avg_by(j, ["p_partkey", "p_name"], "l_extendedprice", count_name="lines", avg_name="avg_sales")


SALES_AVG_BY_PRODUCT_SQL = """
SELECT p_partkey, p_name, count(*) AS lines, avg(l_extendedprice) AS avg_sales
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_type = 'PROMO' GROUP BY p_partkey, p_name
"""


def federated_user_orders(spark: SparkSession, root: str, customer_source: dict | None = None) -> DataFrame:
    """Customers joined with their orders, both registered as tables of one session.

    ``customer_source`` describes where customers live: a JDBC source
    (``{"jdbc": {"url": ..., "dbtable": ..., "partitionColumn": "c_custkey"}}``)
    is read in parallel ranges, and its filters are pushed to the database.
    Without one, customers are read from the lake like the orders.
    """
    sources = {
        "customer": customer_source or {"path": table_path(root, "customer"), "format": "parquet"},
        "orders": {"path": table_path(root, "orders"), "format": "parquet"},
    }
    register_sources(spark, sources, prefix="fed_")
    return spark.sql("""
        SELECT o.o_orderkey, c.c_custkey, c.c_name, o.o_orderdate, o.o_totalprice
        FROM fed_orders o JOIN fed_customer c ON o.o_custkey = c.c_custkey
    """)


FEDERATED_USER_ORDERS_SQL = """
SELECT o_orderkey, c_custkey, c_name, o_orderdate, o_totalprice
FROM orders JOIN customer ON o_custkey = c_custkey
"""
