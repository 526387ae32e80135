"""Folding change logs into current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.operators.common import latest_per_key

CHANGE_ORDER = ["lsn", "source_ts", "msg_offset"]


def last_changes(changes: DataFrame, key: str = "id", order: Sequence[str] = CHANGE_ORDER) -> DataFrame:
    """The last change of each key by (lsn, source time, offset).

    Redelivered and twice-landed messages are the same change and tie
    harmlessly.  The reduction is a partial aggregate, so a hot key is
    reduced map-side before the shuffle.
    """
    return latest_per_key(changes, [key], list(order))


def apply_cdc(changes: DataFrame, values: Sequence[Column | str], key: str = "id",
              order: Sequence[str] = CHANGE_ORDER) -> DataFrame:
    """Current state: the after image of each key's last change; a last delete removes the key."""
    last = last_changes(changes, key, order)
    return last.where(F.col("op") != F.lit("d")).select(*values)


_COLUMNS = "array<struct<field: string, type: string, optional: boolean>>"
#: What a change message declares and holds; row values keep their JSON type.
DECLARED = (f"schema struct<fields: array<struct<field: string, fields: {_COLUMNS}>>>, "
            "payload struct<before: map<string, variant>, after: map<string, variant>>")


def with_declared(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """``messages`` with ``declared``, the columns that each declares for its row, and ``row``: null where it has none."""
    parsed = messages.withColumn("__m", F.from_json(value, DECLARED))
    after = F.filter("__m.schema.fields", lambda f: f["field"] == "after")
    row = F.coalesce("__m.payload.after", "__m.payload.before")
    return parsed.withColumn("declared", F.get(after, F.lit(0))["fields"]).withColumn("row", row).drop("__m")


def row_violations(messages: DataFrame) -> DataFrame:
    """``messages`` with ``reasons``: how the row of each breaks the columns that the message itself declares.

    A member may be undeclared, a column that isn't optional missing, and a value of another type than its column's.
    Only whole numbers, texts and booleans are checked.  Without columns or a row, a message is unreadable.
    """
    value = lambda c: F.try_element_at("row", c["field"])
    missing = lambda c: value(c).isNull() | F.is_variant_null(value(c))
    kind = lambda c: F.schema_of_variant(value(c))
    fits = lambda c: (F.when(c["type"] == "int64", kind(c).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"))
                      .when(c["type"] == "string", kind(c) == "STRING").when(c["type"] == "boolean", kind(c) == "BOOLEAN").otherwise(True))
    names = F.transform("declared", lambda c: c["field"])
    reason = lambda label, columns: F.transform(columns, lambda c: F.concat(F.lit(f"{label}:"), c["field"]))
    reasons = F.concat(
        F.transform(F.array_except(F.map_keys("row"), names), lambda name: F.concat(F.lit("undeclared:"), name)),
        reason("missing", F.filter("declared", lambda c: ~F.coalesce(c["optional"], F.lit(True)) & missing(c))),
        reason("type", F.filter("declared", lambda c: ~missing(c) & ~fits(c))))
    unreadable = F.col("row").isNull() | (F.coalesce(F.size("declared"), F.lit(0)) <= 0)
    found = F.when(unreadable, F.array(F.lit("unreadable"))).otherwise(F.array_sort(reasons))
    return with_declared(messages).withColumn("reasons", found).drop("declared", "row")


def schema_history(messages: DataFrame, topic: str = "topic", arrival: str = "broker_ts") -> DataFrame:
    """Per topic: the versions of its declared columns, when each was seen, and what it added, removed and changed.

    A list of columns that comes back later extends its own version.  Versions are few, so they are compared after
    the messages of each have been counted.
    """
    name, definition = lambda c: c["field"], lambda c: F.concat_ws(" ", c["field"], c["type"], F.when(c["optional"], F.lit("null")))
    seen = with_declared(messages).where(F.size("declared") > 0).groupBy(topic, "declared").agg(
        F.min(arrival).alias("first_seen"), F.max(arrival).alias("last_seen"), F.count(F.lit(1)).alias("messages"))
    lists = seen.withColumn("columns", F.transform("declared", definition)).withColumn("names", F.transform("declared", name))
    order = Window.partitionBy(topic).orderBy("first_seen", F.array_join("columns", ","))
    lists = lists.select("*", F.row_number().over(order).alias("version"), F.lag("columns").over(order).alias("old"), F.lag("names").over(order).alias("old_names"))
    new = F.filter("declared", lambda c: ~F.array_contains("old", definition(c)) & F.array_contains("old_names", name(c)))
    since = lambda columns: F.coalesce(F.array_sort(columns), F.array().cast("array<string>"))
    return lists.select(topic, "version", "columns", "first_seen", "last_seen", "messages", since(F.array_except("names", "old_names")).alias("added"),
                        since(F.array_except("old_names", "names")).alias("removed"), since(F.transform(new, name)).alias("changed"))
