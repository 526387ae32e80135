"""Column expressions for keyed JSON event messages.

A message value is UTF-8 JSON.  It is parsed once into a ``VARIANT`` with
``try_parse_json`` and fields are read with their JSON type checked through
``schema_of_variant``: ``from_json`` would silently turn the number ``1`` into
the text ``"1"``, so it cannot tell a wrong type from a right one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types of the user-activity contract; ItemShared needs schema version 3 or later.
EVENT_TYPES = [
    "PageViewed", "UserLoggedIn", "ItemAddedToCart", "SearchPerformed", "OrderPlaced",
    "UserRegistered", "PaymentFailed", "UserLoggedOut",
]
LATE_EVENT_TYPE = ("ItemShared", 3)

# Event time text: yyyy-MM-ddTHH:mm:ss with optional .SSS, ending in Z.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z$"

REASONS = ["not_json", "bad_schema_id", "missing_event_id", "bad_event_type", "bad_user", "bad_timestamp"]


def value_text(value: Column) -> Column:
    """Binary message value as text; NULL when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse(text: Column) -> Column:
    """The value as a VARIANT when it is a JSON object, else NULL."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def json_type(v: Column, field: str) -> Column:
    """JSON type name of a top-level field (``BIGINT``, ``STRING``, ``VOID`` ...); NULL when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def string_field(v: Column, field: str) -> Column:
    """A top-level field when it is a JSON string, else NULL."""
    return F.when(json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def int_field(v: Column, field: str) -> Column:
    """A top-level field when it is a JSON integer, else NULL."""
    return F.when(json_type(v, field) == "BIGINT", F.try_variant_get(v, f"$.{field}", "bigint"))


def event_time(text: Column) -> Column:
    """UTC timestamp of text ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` naming a real time; else NULL."""
    with_ms = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    no_ms = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.coalesce(with_ms, no_ms))


FIELDS = ["schema_id", "event_id", "event_type", "user_id", "uid", "timestamp", "session_id", "channel"]
INT_FIELDS = ["schema_id", "uid"]


def field_columns(v: Column) -> dict[str, Column]:
    """Per top-level field, computed once: its JSON type, its text when a string, its value when an integer,
    plus the parsed event time.  Later expressions read these columns instead of the VARIANT."""
    cols: dict[str, Column] = {}
    for f in FIELDS:
        cols[f"__t_{f}"] = json_type(v, f)
    return cols


def field_values() -> dict[str, Column]:
    """Second step: typed values from the ``__t_*`` columns of ``field_columns``."""
    cols: dict[str, Column] = {}
    for f in FIELDS:
        cols[f"__s_{f}"] = F.when(F.col(f"__t_{f}") == "STRING", F.try_variant_get(F.col("__v"), f"$.{f}", "string"))
    for f in INT_FIELDS:
        cols[f"__i_{f}"] = F.when(F.col(f"__t_{f}") == "BIGINT", F.try_variant_get(F.col("__v"), f"$.{f}", "bigint"))
    return cols


def event_time_column() -> Column:
    return event_time(F.col("__s_timestamp"))


def decoded_columns() -> dict[str, Column]:
    """Typed event fields (schema versions 1 to 4) from the extracted field columns."""
    schema_id = F.col("__i_schema_id")
    user = F.when(schema_id == 4, F.col("__i_uid").cast("string")).otherwise(F.col("__s_user_id"))
    cols = {
        "schema_id": schema_id.cast("int"),
        "event_id": F.col("__s_event_id"),
        "event_type": F.col("__s_event_type"),
        "user_id": user,
        "event_time": F.col("__event_time"),
        "session_id": F.col("__s_session_id"),
        "channel": F.col("__s_channel"),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def reasons() -> Column:
    """Contract violations, in test order, from the extracted field columns; ``not_json`` alone when the
    value is no JSON object."""
    sid = F.col("__i_schema_id")
    etype = F.col("__s_event_type")
    type_ok = etype.isin(EVENT_TYPES) | ((etype == LATE_EVENT_TYPE[0]) & (sid >= LATE_EVENT_TYPE[1]))
    user_ok = (sid.between(1, 3) & (F.length(F.col("__s_user_id")) > 0)) | ((sid == 4) & F.col("__i_uid").isNotNull())
    checks = [
        (sid.between(1, 4), "bad_schema_id"),
        (F.length(F.col("__s_event_id")) > 0, "missing_event_id"),
        (type_ok, "bad_event_type"),
        (user_ok, "bad_user"),
        (F.col("__event_time").isNotNull(), "bad_timestamp"),
    ]
    found = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for ok, name in checks])
    return F.when(F.col("__v").isNull(), F.array(F.lit("not_json"))).otherwise(F.filter(found, lambda x: x.isNotNull()))
