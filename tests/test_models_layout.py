import datetime as dt
import decimal

import pyarrow.parquet as pq
import pytest


def test_format_size_against_decimal(spark):
    from pyspark.sql import functions as F

    from tarn.functions.sizes import format_size

    def ref(b):
        if b is None:
            return "N/A"
        units = ["B", "KB", "MB", "GB", "TB", "PB"]
        v, i = decimal.Decimal(b), 0
        while v >= 1024 and i < 5:
            v, i = v / 1024, i + 1
        v = (decimal.Decimal(b) / (decimal.Decimal(1024) ** i))
        return f"{v.quantize(decimal.Decimal('0.01'), rounding=decimal.ROUND_HALF_EVEN)} {units[i]}"

    sizes = [None, 0, 1, 1023, 1024, 1152, 1536, 1048575, 1048576, 5 * 1024 ** 3 + 5 * 1024 ** 3 // 1000,
             1024 ** 5 - 1, 1024 ** 5, 1024 ** 6, 2 ** 63 - 1, 1029, 1034, 1044]
    df = spark.createDataFrame([(s,) for s in sizes], "b bigint")
    got = [r[0] for r in df.select(format_size(F.col("b"))).collect()]
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        assert got == [ref(s) for s in sizes]


def test_sorted_files_are_sorted(spark, small, tmp_path):
    from tarn.sources.files import write_sorted
    from tarn.sources.tables import load
    from pyspark.sql import functions as F

    ev = load(spark, small, "user_events")
    path = str(tmp_path / "sorted")
    write_sorted(ev, path, ["event_date"], ["user_id", F.col("created_at").asc_nulls_first()])
    import glob

    for f in glob.glob(f"{path}/**/*.parquet", recursive=True):
        rows = pq.read_table(f, columns=["user_id", "created_at"]).to_pylist()
        keys = [(r["user_id"], (r["created_at"] is not None, r["created_at"])) for r in rows]
        assert keys == sorted(keys)


def test_replace_where_rejects_outside_and_empty(spark, small):
    from pyspark.sql import functions as F

    from tarn.operators import incremental as inc
    from tarn.sources.tables import load

    ev = load(spark, small, "user_events")
    with pytest.raises(ValueError):
        inc.replace_where(ev, ev, [])
    with pytest.raises(ValueError):
        inc.replace_where(ev, ev, [F.col("event_date") == F.lit(dt.date(2026, 6, 13))])


def test_merge_rejects_repeated_keys(spark):
    from tarn.operators import incremental as inc

    t = spark.createDataFrame([("a", 1)], "k string, v int")
    s = spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int")
    with pytest.raises(ValueError):
        inc.merge(t, s, "k")
    assert sorted(inc.merge(t, s, "k", order=["v"]).collect()) == [("a", 1), ("b", 2)]


def test_evolve_policies(spark):
    from tarn.operators import incremental as inc

    t = spark.createDataFrame([(1, "x")], "a int, old string")
    s = spark.createDataFrame([(2, "y")], "a int, new string")
    assert inc.evolve_schema(t, s, "ignore").columns == ["a", "old"]
    assert inc.evolve_schema(t, s, "append_new_columns").columns == ["a", "old", "new"]
    assert inc.evolve_schema(t, s, "sync_all_columns").columns == ["a", "new"]
    with pytest.raises(ValueError):
        inc.evolve_schema(t, s, "fail")


def test_zorder_separates_strings_with_a_common_prefix(spark):
    from tarn.operators.layout import zorder_key

    df = spark.createDataFrame([(f"usr_{i:010d}", 7) for i in range(1000)] + [(None, 7), (" USR_1", 7)], "u string, t int")
    keys = dict(df.select("u", zorder_key(df, ["u", "t"])).collect())
    assert len(set(keys.values())) > 200
    named = [keys[k] for k in sorted(k for k in keys if k)]
    assert named == sorted(named)


def test_no_compacted_file_exceeds_the_target(spark, tmp_path):
    from pyspark.sql import functions as F

    from tarn.sources.files import compact, list_data_files

    path, target = str(tmp_path / "events"), 600_000
    df = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), (F.col("id") % 3).cast("int").alias("day"))
    df.repartition(40).write.partitionBy("day").parquet(path)
    before = dict(list_data_files(spark, path))
    report = compact(spark, path, "day", [0, 1], target)
    after = dict(list_data_files(spark, path))
    assert all(new < old for old, new in report.values()) and max(size for file, size in after.items() if "/day=2/" not in file) <= target
    assert {f for f in before if "/day=2/" in f} == {f for f in after if "/day=2/" in f}
    assert spark.read.parquet(path).exceptAll(df).isEmpty() and spark.read.parquet(path).count() == 60_000


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from tarn.sources.files import list_data_files, write_partitioned

    rows = spark.range(0, 80_000, 1, 16).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.when(F.col("id") < 9, 5).otherwise(6).alias("month"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        write_partitioned(rows, str(tmp_path / "months"), ["month"])
    finally:
        spark.conf.unset(size)
    files = [f for f, _ in list_data_files(spark, str(tmp_path / "months"))]
    assert sum("/month=6/" in f for f in files) > 2 and sum("/month=5/" in f for f in files) == 1
    assert sorted(spark.read.parquet(str(tmp_path / "months")).select("v", "month").collect()) == sorted(rows.collect())
