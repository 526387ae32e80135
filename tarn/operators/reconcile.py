"""Migration checks: keyed diff and summary, aggregate comparison, samples, domains, whole-row diffs,
spec-driven migration and batch audits.

Column names of the two sides are matched case-insensitively: both sides are
lower-cased (and stripped of any dotted qualifier) in one ``select``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarn.sources.files import stage

MATCH, ONLY_OLD, ONLY_NEW = "MATCH_IN_BOTH", "ONLY_IN_OLD", "ONLY_IN_NEW"


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and drop a dotted qualifier, in one projection."""
    return df.select(*[F.col(f"`{c}`").alias(c.split(".")[-1].lower()) for c in df.columns])


def _require(df: DataFrame, cols: Sequence[str], side: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{side} table lacks key column(s) {missing}")


def heavy_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001, fraction: float = 0.01,
               seed: int = 17) -> DataFrame:
    """Keys holding at least ``share`` of the rows, estimated from a deterministic sample.

    The result has at most ``1 / share`` rows, so it is safe to broadcast.
    """
    sample = df.select(*keys).sample(False, fraction, seed)
    n = sample.count()
    if n == 0:
        return sample.limit(0)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= max(2, share * n)).select(*keys)


def _pairs(o: DataFrame, n: DataFrame, pk: Sequence[str], how: str, salts: int = 1) -> DataFrame:
    cond = None
    for k in pk:
        c = F.col(f"__ok_{k}") == F.col(f"__nk_{k}")
        cond = c if cond is None else cond & c
    if salts > 1:
        o = o.withColumn("__so", F.pmod(F.xxhash64(*o.columns), F.lit(salts)))
        n = n.withColumn("__sn", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = cond & (F.col("__so") == F.col("__sn"))
        return o.join(n, cond, how).drop("__so", "__sn")
    return o.join(n, cond, how)


def _joined(old: DataFrame, new: DataFrame, pk: Sequence[str], compare: Sequence[str],
            heavy_share: float | None = 0.001, salts: int = 32) -> DataFrame:
    """Full outer join of the non-NULL-key rows with status, per-column flags and any-mismatch.

    Rows with a NULL key can never match and carry a NULL status, so they are
    kept out of the join; this also keeps them from piling into the single
    reducer that all NULL keys would hash to.  Keys holding a large share of
    one side (found from a sample, a short list) are joined apart: pairs of
    such keys through an inner join whose old side is salted over ``salts``
    buckets and whose new side is copied to every bucket (each pair is formed
    once), and their unmatched rows through anti joins.  Every other key goes
    through the ordinary full outer join.
    """
    old, new = lower_names(old), lower_names(new)
    pk = [k.lower() for k in pk]
    compare = [c.lower() for c in compare]
    _require(old, pk, "old")
    _require(new, pk, "new")
    keyed_old = old.where(_all_not_null(pk))
    keyed_new = new.where(_all_not_null(pk))
    o = keyed_old.select(*[F.col(k).alias(f"__ok_{k}") for k in pk],
                         *[(F.col(c) if c in old.columns else F.lit(None)).alias(f"old_{c}") for c in compare],
                         F.lit(True).alias("__in_old"))
    n = keyed_new.select(*[F.col(k).alias(f"__nk_{k}") for k in pk],
                         *[(F.col(c) if c in new.columns else F.lit(None)).alias(f"new_{c}") for c in compare],
                         F.lit(True).alias("__in_new"))
    heavy = None
    if heavy_share:
        heavy = heavy_keys(keyed_old, pk, heavy_share).unionByName(heavy_keys(keyed_new, pk, heavy_share)).distinct()
        heavy = heavy.collect()
    if heavy:
        spark = old.sparkSession
        hot = spark.createDataFrame(heavy, keyed_old.select(*pk).schema)
        ho = F.broadcast(hot.select(*[F.col(k).alias(f"__ok_{k}") for k in pk]))
        hn = F.broadcast(hot.select(*[F.col(k).alias(f"__nk_{k}") for k in pk]))
        o_hot = o.join(ho, [f"__ok_{k}" for k in pk], "left_semi")
        n_hot = n.join(hn, [f"__nk_{k}" for k in pk], "left_semi")
        o_cold = o.join(ho, [f"__ok_{k}" for k in pk], "left_anti")
        n_cold = n.join(hn, [f"__nk_{k}" for k in pk], "left_anti")
        o_keys = F.broadcast(o_hot.select(*[F.col(f"__ok_{k}").alias(f"__nk_{k}") for k in pk]).distinct())
        n_keys = F.broadcast(n_hot.select(*[F.col(f"__nk_{k}").alias(f"__ok_{k}") for k in pk]).distinct())
        both = _pairs(o_hot, n_hot, pk, "inner", salts)
        only_old = o_hot.join(n_keys, [f"__ok_{k}" for k in pk], "left_anti")
        only_new = n_hot.join(o_keys, [f"__nk_{k}" for k in pk], "left_anti")
        j = (_pairs(o_cold, n_cold, pk, "full_outer").unionByName(both)
             .unionByName(only_old, allowMissingColumns=True).unionByName(only_new, allowMissingColumns=True))
    else:
        j = _pairs(o, n, pk, "full_outer")
    status = (F.when(F.col("__in_old") & F.col("__in_new"), F.lit(MATCH))
              .when(F.col("__in_old"), F.lit(ONLY_OLD))
              .when(F.col("__in_new"), F.lit(ONLY_NEW)))
    flags = {f"{c}_match_status": F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in compare}
    any_bad = F.lit(False)
    for f in flags.values():
        any_bad = any_bad | ~f
    cols = [F.coalesce(F.col(f"__ok_{k}"), F.col(f"__nk_{k}")).alias(k) for k in pk]
    cols.append(status.alias("existence_status"))
    for c in compare:
        cols += [F.col(f"old_{c}"), F.col(f"new_{c}"), flags[f"{c}_match_status"].alias(f"{c}_match_status")]
    cols.append(F.when(status == F.lit(MATCH), any_bad).otherwise(F.lit(False)).alias("any_data_mismatch"))
    return j.select(*cols)


def _all_not_null(cols: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def reconcile(old: DataFrame, new: DataFrame, pk: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keyed diff: rows present on one side only, or on both with a differing compared column.

    Repeated keys fan out (one row per joined pair).  Columns: the keys, then
    ``existence_status``, then ``old_c``, ``new_c``, ``c_match_status`` per
    compared column, then ``any_data_mismatch``.
    """
    return _differing(_joined(old, new, pk, compare))


def _differing(joined: DataFrame) -> DataFrame:
    return joined.where((F.col("existence_status") != F.lit(MATCH)) | F.col("any_data_mismatch"))


def reconcile_with_summary(old: DataFrame, new: DataFrame, pk: Sequence[str],
                           compare: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The keyed diff of ``reconcile`` and, in one row, six counts; both come from one join.

    The joined rows are counted on their way to the stored diff.  The two
    totals count every input row, NULL keys and repeats included.
    """
    status, counted = F.col("existence_status"), Observation()
    counts = {
        "rows_in_both_by_pk": status == MATCH,
        "rows_only_in_old_table": status == ONLY_OLD,
        "rows_only_in_new_table": status == ONLY_NEW,
        "rows_in_both_with_data_mismatches": (status == MATCH) & F.col("any_data_mismatch"),
    }
    joined = _joined(old, new, pk, compare).observe(
        counted, *[F.count(F.when(c, F.lit(1))).alias(name) for name, c in counts.items()])
    diff = stage(_differing(joined), "reconcile_diff")
    row = {"total_rows_old_table": old.count(), "total_rows_new_table": new.count()} | counted.get
    return diff, old.sparkSession.createDataFrame([tuple(row.values())], ", ".join(f"{name} long" for name in row))


def hash_sample(buckets: int, pick: int = 0) -> Callable[[Column], Column]:
    """Sampling rule: keep keys whose hash falls in bucket ``pick`` of ``buckets``."""
    return lambda k: F.pmod(F.xxhash64(k), F.lit(buckets)) == F.lit(pick)


def modulo_sample(buckets: int, pick: int) -> Callable[[Column], Column]:
    """Sampling rule for integer keys: keep keys with ``key mod buckets == pick``."""
    return lambda k: F.pmod(k, F.lit(buckets)) == F.lit(pick)


def spot_check(old: DataFrame, new: DataFrame, pk: Sequence[str], compare: Sequence[str],
               sample: Callable[[Column], Column] | None = None) -> DataFrame:
    """The keyed diff restricted to a sample of keys picked by a rule on the key.

    Both sides apply the same rule, so both pick the same keys; the filter is
    applied before the join and pushed into the scans.  The default rule keeps
    one key hash bucket in ten.
    """
    if sample is None:
        sample = hash_sample(10)
    old_l, new_l = lower_names(old), lower_names(new)
    k = pk[0].lower()
    return reconcile(old_l.where(sample(F.col(k))), new_l.where(sample(F.col(k))), pk, compare)


def numeric_columns(old: DataFrame, new: DataFrame) -> list[str]:
    """Lower-cased names numeric on both sides, in the old side's order."""
    o, n = lower_names(old), lower_names(new)
    nt = {f.name: f.dataType for f in n.schema.fields}
    return [f.name for f in o.schema.fields
            if isinstance(f.dataType, NumericType) and isinstance(nt.get(f.name), NumericType)]


def _profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """row_count plus sum/min/max/avg per column as (metric, column_name, value) rows, one pass."""
    aggs = [F.count(F.lit(1)).cast("double").alias("row_count")]
    for c in cols:
        x = F.col(c)
        aggs += [F.sum(x).cast("double").alias(f"sum__{c}"), F.min(x).cast("double").alias(f"min__{c}"),
                 F.max(x).cast("double").alias(f"max__{c}"),
                 # exact sum over count: a decimal avg() would round to the result type's scale first
                 (F.sum(x).cast("double") / F.count(x)).alias(f"avg__{c}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit("row_count").alias("metric"), F.lit(None).cast("string").alias("column_name"),
                        F.col("row_count").alias("value"))]
    for c in cols:
        for m in ("sum", "min", "max", "avg"):
            entries.append(F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column_name"),
                                    F.col(f"{m}__{c}").alias("value")))
    return wide.select(F.inline(F.array(*entries)))


def reconcile_aggregates(old: DataFrame, new: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare row count and sum, min, max, avg of the numeric columns shared by both sides."""
    cols = numeric_columns(old, new)
    o = _profile(lower_names(old), cols).withColumnRenamed("value", "old_value")
    n = _profile(lower_names(new), cols).withColumnRenamed("value", "new_value")
    j = o.join(n, (o.metric == n.metric) & o.column_name.eqNullSafe(n.column_name)).select(
        o.metric, o.column_name, "old_value", "new_value")
    ov, nv = F.col("old_value"), F.col("new_value")
    close = F.abs(ov - nv) <= F.lit(rel_tol) * F.greatest(F.abs(ov), F.abs(nv))
    matches = F.when(ov.isNull() & nv.isNull(), F.lit(True)).otherwise(F.coalesce(close, F.lit(False)))
    return j.withColumn("matches", matches)


def _unpivot_values(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct non-NULL (column_name, column_value) pairs; ``columns`` maps reported name -> source column."""
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(src).cast("string").alias("column_value"))
               for name, src in columns.items()]
    return df.select(F.inline(F.array(*entries))).where(F.col("column_value").isNotNull()).distinct()


def domain_diff(old: DataFrame, new: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Categorical values found on one side only.

    ``columns`` maps each old column name to its new name (equal when not
    renamed); names match case-insensitively and values exactly.
    """
    o = _unpivot_values(lower_names(old), {k.lower(): k.lower() for k in columns})
    n = _unpivot_values(lower_names(new), {k.lower(): v.lower() for k, v in columns.items()})
    return (o.subtract(n).withColumn("side", F.lit(ONLY_OLD))
            .unionByName(n.subtract(o).withColumn("side", F.lit(ONLY_NEW))))


def full_diff(old: DataFrame, new: DataFrame, columns: dict[str, str] | Sequence[str]) -> DataFrame:
    """Keyless whole-row comparison respecting duplicates (multiset difference both ways).

    ``columns`` lists the compared columns, optionally mapped to a common type
    (``{"order_amount": "decimal(12,2)"}``); NULLs compare equal.
    """
    spec = columns if isinstance(columns, dict) else {c: None for c in columns}
    proj = [F.col(c.lower()).cast(t).alias(c.lower()) if t else F.col(c.lower()) for c, t in spec.items()]
    o = lower_names(old).select(*proj)
    n = lower_names(new).select(*proj)
    return (o.exceptAll(n).select(F.lit(ONLY_OLD).alias("side"), "*")
            .unionByName(n.exceptAll(o).select(F.lit(ONLY_NEW).alias("side"), "*")))


def apply_migration(df: DataFrame, fields: Sequence[dict], added: Sequence[str] = (),
                    deleted: Sequence[str] = ()) -> DataFrame:
    """Move a legacy table into its migrated shape in one ``select``.

    Each field takes the legacy column ``previous_column_name`` (or its own
    name), cast to ``data_type``; an added field without a legacy source is
    NULL.  Reading a column listed in ``deleted`` is rejected.
    """
    legacy = lower_names(df)
    deleted_l = {d.lower() for d in deleted}
    added_l = {a.lower() for a in added}
    cols = []
    for f in fields:
        name = f["name"]
        src = (f.get("previous_column_name") or name).lower()
        if src in deleted_l:
            raise ValueError(f"field {name!r} reads deleted column {src!r}")
        if src in legacy.columns:
            cols.append(F.col(src).cast(f["data_type"]).alias(name))
        elif name.lower() in added_l:
            cols.append(F.lit(None).cast(f["data_type"]).alias(name))
        else:
            raise ValueError(f"field {name!r} has no legacy source column {src!r}")
    return legacy.select(*cols)


def batch_counts(source: DataFrame, target: DataFrame, batch: Callable[[DataFrame], Column]) -> DataFrame:
    """Rows per batch on both sides, missing rows and a completeness flag (one row per batch)."""
    s = source.groupBy(batch(source).alias("batch")).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy(batch(target).alias("batch")).agg(F.count(F.lit(1)).alias("target_rows"))
    j = s.join(t, "batch", "full_outer").na.fill(0, ["source_rows", "target_rows"])
    return j.select("batch", "source_rows", "target_rows",
                    (F.col("source_rows") - F.col("target_rows")).alias("missing_rows"),
                    (F.col("source_rows") == F.col("target_rows")).alias("complete"))


def reconcile_aggregates_many(pairs: dict[str, tuple[DataFrame, DataFrame]], rel_tol: float = 1e-9) -> DataFrame:
    """``reconcile_aggregates`` for several table pairs at once, with a ``table_name`` column."""
    out = None
    for name, (old, new) in pairs.items():
        part = reconcile_aggregates(old, new, rel_tol).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no table pairs given")
    return out
