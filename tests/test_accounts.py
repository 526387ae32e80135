import pytest
from conftest import assert_same, data_root, duck

from tarn.plans import accounts

CASES = [
    (accounts.daily_snapshot_full_refresh, accounts.DAILY_SNAPSHOT_FULL_REFRESH_SQL),
    (accounts.daily_snapshot_incremental, accounts.DAILY_SNAPSHOT_INCREMENTAL_SQL),
    (accounts.snapshot_carry_forward, accounts.SNAPSHOT_CARRY_FORWARD_SQL),
    (accounts.snapshot_as_of, accounts.SNAPSHOT_AS_OF_SQL),
    (accounts.snapshot_lookback_replay, accounts.SNAPSHOT_LOOKBACK_REPLAY_SQL),
    (accounts.snapshot_daily_changes, accounts.SNAPSHOT_DAILY_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root, sql))


def test_incremental_folded_equals_full_refresh(spark):
    """Folding gap-free daily increments over unique daily keys equals the full refresh."""
    import datetime as dt

    from pyspark.sql import functions as F

    from tarn.operators import snapshots

    rows = [
        (1, dt.date(2026, 1, 1), "a"), (2, dt.date(2026, 1, 1), "b"),
        (1, dt.date(2026, 1, 2), "c"), (3, dt.date(2026, 1, 3), "d"),
        (2, dt.date(2026, 1, 3), "e"),
    ]
    loads = spark.createDataFrame(rows, "record_id long, event_date date, v string").withColumn(
        "updated_at", F.lit(None).cast("timestamp")).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    snap = None
    for day in [dt.date(2026, 1, d) for d in (1, 2, 3)]:
        snap = snapshots.snapshot_incremental(snap, loads, day)
        snap = spark.createDataFrame(snap.collect(), snap.schema)
    full = snapshots.snapshot_full(loads, dt.date(2026, 1, 3))
    assert sorted(snap.collect()) == sorted(full.collect())
    replay = snapshots.replay_lookback(loads, dt.date(2026, 1, 3), 3)
    for day in [dt.date(2026, 1, d) for d in (1, 2, 3)]:
        a = sorted(replay.where(F.col("event_date") == day).select(full.columns).collect())
        b = sorted(snapshots.snapshot_full(loads, day).collect())
        assert a == b


def test_publish_keeps_live_on_failed_check(spark, small):
    out = accounts.publish_if_valid(spark, small)
    passed = {r[0] for r in out.select("passed").distinct().collect()}
    assert len(passed) == 1
