"""Analytics building blocks: filtered group aggregates, lookups, a calendar dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], where: Column | None = None, name: str = "count") -> DataFrame:
    """Filtered group count."""
    d = df.where(where) if where is not None else df
    return d.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, keys: Sequence[str], value: str, where: Column | None = None,
           count_name: str = "count", avg_name: str = "avg") -> DataFrame:
    """Filtered group average (with the group's row count)."""
    d = df.where(where) if where is not None else df
    return d.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(avg_name))


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: Column) -> DataFrame:
    """Left join of reference data; rows of ``df`` are never dropped."""
    return df.join(lookup, on, "left")


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in [start, end]: date, day_name (English), iso_week, is_weekend.

    A calendar has one row per day, so it is always small enough to broadcast.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return days.select(
        "date",
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("iso_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )
