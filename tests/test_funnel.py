"""The streamed session funnel: late events, any cut into batches, and a stop in between."""
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from tarn.operators import events as ops
from tarn.plans import events
from tarn.sources.tables import load

GAP = dt.timedelta(minutes=30)


def plain_funnel(rows):
    users, days = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0, Decimal(0)])
    for user, at, kind, amount in rows:
        users[user].append((at, kind, amount or Decimal(0)))
    for visits in users.values():
        visits.sort(key=lambda v: v[0])
        sessions = [[visits[0]]]
        for before, visit in zip(visits, visits[1:]):
            sessions[-1].append(visit) if visit[0] - before[0] <= GAP else sessions.append([visit])
        for session in sessions:
            day, kinds = days[session[0][0].date()], {kind for _, kind, _ in session}
            for i, kind in enumerate([None, "SearchPerformed", "ItemAddedToCart", "OrderPlaced"]):
                day[i] += kind is None or kind in kinds
            day[4] += sum(amount for _, _, amount in session)
    return {day: tuple(x) for day, x in days.items()}


def funnel(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_funnel_equals_a_plain_count(spark, scale):
    root = data_root(scale)
    clean = events.clean(spark, root, keep_value=True).select("user_id", "event_time", "event_type", ops.placed_amount())
    got = events.session_funnel_daily(spark, root)
    assert got.columns == ["session_date", "sessions", "searched", "carted", "ordered", "revenue"]
    assert funnel(got) == plain_funnel(map(tuple, clean.collect()))


def test_a_late_event_joins_two_sessions(spark):
    rows = [("u", 0, "SearchPerformed", None), ("u", 50, "OrderPlaced", "2.50"), ("u", 25, "PageViewed", None)]
    df = spark.createDataFrame(rows, "user_id string, m long, event_type string, a string").select(
        "user_id", F.timestamp_seconds(F.col("m") * 60).alias("event_time"), "event_type", F.col("a").cast("decimal(18,2)").alias("amount"))
    day = dt.date(1970, 1, 1)
    assert funnel(ops.session_funnel(df.where("event_type <> 'PageViewed'"))) == {day: (2, 1, 0, 1, Decimal("2.50"))}
    assert funnel(ops.session_funnel(df)) == {day: (1, 1, 0, 1, Decimal("2.50"))}
