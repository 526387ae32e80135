"""Governance: retention and privacy tags from model metadata, retention enforcement,
subject erasure and personal-data redaction.

Model metadata (``model_specs``) has one row per warehouse model with its
schema, materialization, retention setting and field list.  Tags are derived
as DataFrames and can be applied to stored tables as table properties and
column metadata.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.common import as_date
from tarn.sources.files import drop_partitions, in_partitions, overwrite_partitions, stage

# Default retention by lower-cased schema name when a model sets none.
SCHEMA_RETENTION = {"stage": "2y", "core": "3y", "report": "5y"}
DEFAULT_RETENTION = "permanent"

GDPR_TABLE_TAG = ("gdpr_deletion", "enabled")
GDPR_COLUMN_TAG = "gdpr_column_type"
DEFAULT_GDPR_TYPE = "user_identifier"


def model_spec(models: DataFrame, name: str) -> dict:
    """The metadata row of one model as a dict (fields as a list of dicts)."""
    rows = models.where(F.col("model_name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {name!r} not found exactly once")
    r = rows[0].asDict(recursive=True)
    r["fields"] = r.get("fields") or []
    r["added_columns"] = r.get("added_columns") or []
    r["deleted_columns"] = r.get("deleted_columns") or []
    return r


def retention_value(retention: Column, schema_name: Column) -> Column:
    """A non-empty retention setting wins as is; else the default of the lower-cased schema."""
    default = F.lit(DEFAULT_RETENTION)
    for schema, value in SCHEMA_RETENTION.items():
        default = F.when(F.lower(schema_name) == F.lit(schema), F.lit(value)).otherwise(default)
    return F.when(F.length(retention) >= 1, retention).otherwise(default)


def retention_policy(models: DataFrame) -> DataFrame:
    """(model_name, retention) per model."""
    return models.select("model_name", retention_value(F.col("retention"), F.col("schema_name")).alias("retention"))


def privacy_tags(models: DataFrame) -> DataFrame:
    """Personal-data tags of opted-in models: one table tag and one tag per field.

    A field's value is its explicit ``gdpr_column_type`` when non-empty, else
    ``user_identifier`` when ``is_gdpr_column``, else NULL (the tag is unset).
    Models that are not opted in give no rows.
    """
    opted = models.where(F.col("is_gdpr_model") == F.lit(True))
    table_rows = opted.select("model_name", F.lit(None).cast("string").alias("column_name"),
                              F.lit(GDPR_TABLE_TAG[0]).alias("tag"), F.lit(GDPR_TABLE_TAG[1]).alias("tag_value"))
    fields = opted.select("model_name", F.explode("fields").alias("f"))
    explicit = F.col("f.gdpr_column_type")
    value = (F.when(F.length(explicit) >= 1, explicit)
             .when(F.col("f.is_gdpr_column") == F.lit(True), F.lit(DEFAULT_GDPR_TYPE)))
    field_rows = fields.select("model_name", F.col("f.name").alias("column_name"),
                               F.lit(GDPR_COLUMN_TAG).alias("tag"), value.alias("tag_value"))
    return table_rows.unionByName(field_rows)


def ignored_privacy_tags(models: DataFrame) -> DataFrame:
    """Models that declare column types but are not opted in: their column tags are ignored."""
    not_opted = models.where(~F.coalesce(F.col("is_gdpr_model"), F.lit(False)))
    f = not_opted.select("model_name", F.explode("fields").alias("f"))
    return (f.where((F.length("f.gdpr_column_type") >= 1) | (F.col("f.is_gdpr_column") == F.lit(True)))
            .select("model_name", F.col("f.name").alias("column_name")))


def retention_tags(models: DataFrame) -> DataFrame:
    """The retention of each model as a tag of its table."""
    return retention_policy(models).select("model_name", F.lit(None).cast("string").alias("column_name"),
                                           F.lit("retention").alias("tag"), F.col("retention").alias("tag_value"))


def model_tags(models: DataFrame) -> DataFrame:
    """Every tag a model carries after tagging: retention for all, privacy tags that are set."""
    return retention_tags(models).unionByName(privacy_tags(models).where(F.col("tag_value").isNotNull()))


def apply_tags(spark: SparkSession, table: str, tags: list[dict]) -> None:
    """Set tags on a catalog table as properties: ``tag`` for the table, ``tag.column`` for a column.

    ``tags`` holds dicts with ``column_name`` (None for the table), ``tag``,
    ``tag_value`` (None unsets).  Setting a property to the value it already
    has changes nothing, so the hook is idempotent.
    """
    values = {t["tag"] if t["column_name"] is None else f"{t['tag']}.{t['column_name']}": t["tag_value"] for t in tags}
    kept = ", ".join(f"'{_q(k)}' = '{_q(v)}'" for k, v in sorted(values.items()) if v is not None)
    unset = ", ".join(f"'{_q(k)}'" for k, v in sorted(values.items()) if v is None)
    if kept:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({kept})")
    if unset:
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({unset})")


def tag_tables(spark: SparkSession, tags: DataFrame, database: str) -> None:
    """Apply ``tags`` (model_name, column_name, tag, tag_value) to the models' tables in ``database``.

    Models without a table there are passed over.  Tags are metadata of the
    catalog's tables, so they are few enough for the driver.
    """
    present = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{database}`").collect() if not r["isTemporary"]}
    by_table: dict[str, list[dict]] = {}
    for r in tags.where(F.lower("model_name").isin(list(present))).collect():
        by_table.setdefault(r["model_name"].lower(), []).append(r.asDict())
    for name, own in by_table.items():
        apply_tags(spark, f"`{database}`.`{name}`", own)


def with_column_tags(df: DataFrame, tags: list[dict]) -> DataFrame:
    """Attach column tags as ``StructField`` metadata (kept through a Parquet round trip)."""
    by_col: dict[str, dict] = {}
    for t in tags:
        if t["column_name"] and t["tag_value"] is not None:
            by_col.setdefault(t["column_name"], {})[t["tag"]] = t["tag_value"]
    cols = []
    for f in df.schema.fields:
        meta = dict(f.metadata or {})
        meta.update(by_col.get(f.name, {}))
        cols.append(F.col(f"`{f.name}`").alias(f.name, metadata=meta))
    return df.select(*cols)


def _q(v: str) -> str:
    return str(v).replace("\\", "\\\\").replace("'", "\\'")


_SPAN = re.compile(r"^\s*(\d+)\s*([dmyDMY])\s*$")


def retention_cutoff(policy: str | None, run_date) -> dt.date | None:
    """Cutoff date for a retention value ``N d|m|y`` (calendar months/years); None keeps everything."""
    if policy is None:
        return None
    m = _SPAN.match(policy)
    if not m:
        return None
    n, unit = int(m.group(1)), m.group(2).lower()
    d = as_date(run_date)
    if unit == "d":
        return d - dt.timedelta(days=n)
    months = n if unit == "m" else 12 * n
    y, mo = divmod(d.year * 12 + (d.month - 1) - months, 12)
    mo += 1
    return dt.date(y, mo, min(d.day, calendar.monthrange(y, mo)[1]))


def apply_retention(df: DataFrame, run_date, days_to_keep: int = 365, date_col: str = "event_date",
                    today: dt.date | None = None) -> DataFrame:
    """Delete rows with ``date_col`` before ``run_date - days_to_keep``.

    Applies only when the run date is not in the future; rows on the cutoff
    and rows with a NULL date stay.
    """
    d = as_date(run_date)
    if d > (today or dt.date.today()):
        return df
    cutoff = d - dt.timedelta(days=days_to_keep)
    return df.where(F.col(date_col).isNull() | (F.col(date_col) >= F.lit(cutoff)))


def enforce_retention(df: DataFrame, policy: str | None, run_date, date_col: str = "event_date") -> DataFrame:
    """Apply a retention value (``90d``, ``18m``, ``2y``, ``permanent``) relative to the run date."""
    cutoff = retention_cutoff(policy, run_date)
    if cutoff is None:
        return df
    return df.where(F.col(date_col).isNull() | (F.col(date_col) >= F.lit(cutoff)))


def subject_key(c: Column) -> Column:
    """Normalized subject id: trimmed of outer white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def erase_subjects(df: DataFrame, column: str, requests: DataFrame, request_col: str = "subject_id") -> DataFrame:
    """Rows whose normalized ``column`` equals no requested subject (NULL is never erased).

    An anti join against the distinct requests: Spark broadcasts them when
    small and shuffles otherwise.
    """
    req = requests.select(subject_key(F.col(request_col)).alias("__subject")).where(
        F.col("__subject").isNotNull()).distinct()
    keyed = df.withColumn("__subject_key", subject_key(F.col(column)))
    kept = keyed.join(req, keyed["__subject_key"] == req["__subject"], "left_anti")
    return kept.drop("__subject_key")


# Personal-data patterns masked in free text (applied in this order).
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
IBAN_PATTERN = r"[A-Z]{2}[0-9]{2}(?: [0-9A-Z]{1,4}){2,}"
# '+', one to three digits, then groups each after one space or hyphen; the lookahead asks for 7 digits in all
PHONE_PATTERN = r"\+(?=(?:[ -]?[0-9]){7})[0-9]{1,3}(?:[ -][0-9]+)+"


def redact_pii(text: Column) -> tuple[Column, Column]:
    """Mask e-mail addresses, bank-account numbers and phone numbers; returns (text, replacements).

    Each pattern is counted with ``regexp_count`` before it is replaced with
    ``regexp_replace``, all JVM-side; greedy quantifiers give the leftmost,
    longest match at every position.
    """
    n_email = F.regexp_count(text, F.lit(EMAIL_PATTERN))
    t1 = F.regexp_replace(text, EMAIL_PATTERN, "[EMAIL]")
    n_iban = F.regexp_count(t1, F.lit(IBAN_PATTERN))
    t2 = F.regexp_replace(t1, IBAN_PATTERN, "[IBAN]")
    n_phone = F.regexp_count(t2, F.lit(PHONE_PATTERN))
    t3 = F.regexp_replace(t2, PHONE_PATTERN, "[PHONE]")
    return t3, (n_email + n_iban + n_phone).cast("int")


def erase_from_table(spark: SparkSession, path: str, column: str, requests: DataFrame,
                     partition_col: str = "event_date", request_col: str = "subject_id") -> DataFrame:
    """Erase requested subjects from the date-partitioned table at ``path``.

    Only partitions that hold an erased row are rewritten (their kept rows are
    staged, then written with dynamic overwrite); a partition left empty is
    dropped.  Returns the requests that matched at least one row, i.e. the
    requests this run applied.
    """
    table = spark.read.parquet(path)
    req = requests.select(subject_key(F.col(request_col)).alias("__subject")).where(
        F.col("__subject").isNotNull()).distinct()
    keyed = table.withColumn("__subject_key", subject_key(F.col(column)))
    hits = stage(keyed.join(req, keyed["__subject_key"] == req["__subject"], "left_semi")
                 .select(partition_col, "__subject_key"), "erase_hits")
    touched = [r[0] for r in hits.select(partition_col).distinct().collect()]
    if touched:
        scope = table.where(in_partitions(partition_col, touched))
        kept = stage(erase_subjects(scope, column, requests, request_col), "erase_kept")
        remaining = {r[0] for r in kept.select(partition_col).distinct().collect()}
        overwrite_partitions(kept, path, [partition_col])
        drop_partitions(spark, path, table, partition_col, [v for v in touched if v not in remaining])
    return hits.select(F.col("__subject_key").alias(request_col)).distinct()
