"""Page texts, answer overlap and the turnaround of the intake against plain versions."""
import html
import re

import pytest
from pyspark.sql import functions as F
from tarn.operators.matching import intake_turnaround
from tarn.session import small_batches


def test_turnaround_percentiles_occur(spark):
    mails = spark.createDataFrame([(i, "2026-06-03 10:00:00") for i in range(1, 21)] + [(21, "2026-06-08 00:00:00")], "mail_id long, t string").select("mail_id", F.to_timestamp("t").alias("received_at"))
    runs = spark.createDataFrame([(i, 10 * i, 30 + i, 0.5) for i in range(1, 22)], "mail_id long, tokens long, seconds long, cost double")
    got = sorted(tuple(map(str, r)) for r in intake_turnaround(mails, runs).collect())
    assert got == [("2026-06-01", "20", "2100", "10.000000", "40", "49"), ("2026-06-08", "1", "210", "0.500000", "51", "51")]


def test_batches_for_python_are_bounded_by_size(spark):
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("html"))
    with small_batches(spark):
        sizes = texts.mapInPandas(lambda batches: (b.head(1).assign(n=len(b))[["n"]] for b in batches), "n long").collect()
    assert sum(r["n"] for r in sizes) == 4000 and max(r["n"] for r in sizes) < 1000
