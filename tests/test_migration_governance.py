import pytest

from tarn.plans import  migration


def test_reconcile_self_is_empty(spark, small):
    from tarn.operators import reconcile as rc
    from tarn.sources.tables import load

    old = load(spark, small, "legacy_orders").where("order_id is not null")
    assert rc.reconcile(old, old, ["order_id"], ["customer_ref", "order_amount"]).count() == 0


def test_missing_key_fails_early(spark, small):
    from tarn.operators import reconcile as rc
    from tarn.sources.tables import load

    old = load(spark, small, "legacy_orders")
    with pytest.raises(ValueError):
        rc.reconcile(old.drop("order_id"), old, ["order_id"], ["region"])


def test_redact_pii(spark):
    from pyspark.sql import functions as F

    from tarn.operators.governance import redact_pii

    # made-up contact details for the test
    rows = [
        ("mail jane.doe@example.com or +49 30 1234567 now",),
        ("IBAN DE89 3704 0044 0532 0130 00 end",),
        ("short +1 23 is not a phone",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    text, n = redact_pii(F.col("t"))
    got = [tuple(r) for r in df.select(text, n).collect()]
    assert got[0] == ("mail [EMAIL] or [PHONE] now", 2)
    assert got[1] == ("IBAN [IBAN] end", 1)
    assert got[2] == ("short +1 23 is not a phone", 0)
    assert got[3] == (None, None)


def test_retention_cutoff_units():
    import datetime as dt

    from tarn.operators.governance import retention_cutoff

    d = dt.date(2026, 6, 30)
    assert retention_cutoff("14d", d) == dt.date(2026, 6, 16)
    assert retention_cutoff(" 2Y ", d) == dt.date(2024, 6, 30)
    assert retention_cutoff("18m", dt.date(2026, 3, 31)) == dt.date(2024, 9, 30)
    assert retention_cutoff("permanent", d) is None
    assert retention_cutoff("", d) is None


def test_tags_are_idempotent(spark, small, tmp_path):
    from tarn.operators import governance as gov
    from tarn.sources.tables import load

    models = load(spark, small, "model_specs")
    tags = [r.asDict() for r in gov.model_tags(models).where("model_name = 'user_events_daily'").collect()]
    spark.sql(f"CREATE TABLE tag_probe (user_id string) USING parquet LOCATION '{tmp_path}/t'")
    try:
        gov.apply_tags(spark, "tag_probe", tags)
        first = sorted(tuple(r) for r in spark.sql("SHOW TBLPROPERTIES tag_probe").collect())
        gov.apply_tags(spark, "tag_probe", tags)
        second = sorted(tuple(r) for r in spark.sql("SHOW TBLPROPERTIES tag_probe").collect())
        assert first == second
        assert ("retention", "180d") in first
    finally:
        spark.sql("DROP TABLE IF EXISTS tag_probe")


def test_erasure_applies_and_drops_partitions(spark, tmp_path):
    import datetime as dt

    from tarn.operators import governance as gov

    # made-up subjects for the test
    rows = [(dt.date(2026, 1, 1), " Alice "), (dt.date(2026, 1, 1), "bob"), (dt.date(2026, 1, 2), "ALICE"),
            (dt.date(2026, 1, 3), None)]
    df = spark.createDataFrame(rows, "event_date date, user_id string")
    path = str(tmp_path / "t")
    df.write.partitionBy("event_date").parquet(path)
    req = spark.createDataFrame([("alice",), ("carol",)], "subject_id string")
    applied = {r[0] for r in gov.erase_from_table(spark, path, "user_id", req).collect()}
    assert applied == {"alice"}
    left = sorted((r[0], r[1]) for r in spark.read.parquet(path).select("event_date", "user_id").collect())
    assert left == [(dt.date(2026, 1, 1), "bob"), (dt.date(2026, 1, 3), None)]
    import os

    assert not any(d.startswith("event_date=2026-01-02") for d in os.listdir(path))


def test_reconcile_heavy_keys_match_plain_join(spark):
    import random

    from tarn.operators import reconcile as rc

    rnd = random.Random(5)
    # made-up orders for the test: key 0 holds a third of the new rows and a few old ones
    old = [(0 if i % 50 == 0 else i, f"c{i % 7}", i % 3) for i in range(3000)]
    new = [(0, f"c{i % 7}", i % 3) if i % 3 == 0 else (i + rnd.choice([0, 0, 1]), f"c{i % 7}", i % 4)
           for i in range(3000)]
    new += [(7777777, "x", 1)]
    o = spark.createDataFrame(old, "order_id long, customer_ref string, item_count int")
    n = spark.createDataFrame(new, "order_id long, customer_ref string, item_count int")
    plain = rc._joined(o, n, ["order_id"], ["customer_ref", "item_count"], heavy_share=None)
    split = rc._joined(o, n, ["order_id"], ["customer_ref", "item_count"], heavy_share=0.05, salts=8)
    assert rc.heavy_keys(n, ["order_id"], 0.05).count() >= 1
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


def test_rows_without_a_date_survive_erasure_and_replacement(spark, tmp_path):
    import datetime as dt

    from tarn.operators import governance as gov
    from tarn.operators import incremental as inc

    # made-up subjects for the test
    df = spark.createDataFrame([(None, "a"), (None, "keep"), (None, "b"), (dt.date(2026, 1, 1), "c")], "event_date date, user_id string")
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    df.write.partitionBy("event_date").parquet(one)
    df.write.partitionBy("event_date").parquet(two)
    gov.erase_from_table(spark, one, "user_id", spark.createDataFrame([("a",)], "subject_id string"))
    assert sorted(r["user_id"] for r in spark.read.schema(df.schema).parquet(one).collect()) == ["b", "c", "keep"]
    inc.replace_where_table(spark, two, df.where("user_id = 'b'"), "user_id in ('a', 'b')")
    assert sorted(r["user_id"] for r in spark.read.schema(df.schema).parquet(two).collect()) == ["b", "c", "keep"]


def test_backfill_from_mid_month_keeps_the_rest(spark, small):
    import datetime as dt

    out = migration.backfill_range(spark, small, dt.date(2025, 8, 15), dt.date(2025, 9, 1))
    target = spark.read.parquet(f"{small}/migrated_orders.parquet")
    early = "ordered_at >= '2025-08-01' and ordered_at < '2025-08-15'"
    assert out.where(early).count() == target.where(early).count() > 0


def test_diff_and_summary_of_one_join(spark):
    from tarn.operators.reconcile import reconcile_with_summary

    schema = "id long, v string"
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, None), (None, "x")], schema)
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "x")], schema)
    diff, summary = reconcile_with_summary(old, new, ["id"], ["v"])
    assert sorted((r["id"], r["existence_status"], r["any_data_mismatch"]) for r in diff.collect()) == [
        (2, "MATCH_IN_BOTH", True), (3, "ONLY_IN_OLD", False), (4, "ONLY_IN_NEW", False)]
    assert [tuple(r) for r in summary.collect()] == [(5, 4, 3, 1, 1, 1)]
    diff, summary = reconcile_with_summary(old.where("false"), new.where("false"), ["id"], ["v"])
    assert diff.count() == 0 and [tuple(r) for r in summary.collect()] == [(0,) * 6]
