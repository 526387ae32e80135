"""Windows, hours and schema versions of events against plain counts."""
import datetime as dt
import json
from collections import defaultdict

import pytest
from conftest import data_root, norm

from tarn.plans import events, tenders

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def test_sliding_windows(spark, root):
    want = defaultdict(list)
    for kind, at, user in events.clean(spark, root).select("event_type", "event_time", "user_id").collect():
        first = (norm(at) - EPOCH) // dt.timedelta(seconds=10)
        for i in range(6):
            want[kind, EPOCH + dt.timedelta(seconds=10 * (first - i))].append(user)
    got = {(r["event_type"], norm(r["window_start"])): (norm(r["window_end"]) - norm(r["window_start"]), r["events"], r["users"]) for r in events.sliding_window_counts(spark, root).collect()}
    assert got == {k: (dt.timedelta(seconds=60), len(v), len(set(v))) for k, v in want.items()}


def test_hours(spark, root):
    want = defaultdict(list)
    for at, channel, user, kind in events.clean(spark, root).select("event_time", "channel", "user_id", "event_type").collect():
        want[norm(at).replace(minute=0, second=0, microsecond=0), "unknown" if channel is None else channel].append((user, kind))
    got = {(norm(r["hour"]), r["channel"]): (r["users"], r["events"], r["purchases"]) for r in events.hourly_active_users(spark, root).collect()}
    assert got == {k: (len({u for u, _ in v}), len(v), sum(kind == "OrderPlaced" for _, kind in v)) for k, v in want.items()}


def test_schema_versions(spark, root):
    want = {}
    for r in spark.read.parquet(f"{root}/event_messages.parquet").collect():
        try:
            value = json.loads(r["msg_value"])
        except ValueError:
            continue
        version = value.get("schema_id") if isinstance(value, dict) else None
        if type(version) is int and 1 <= version <= 4:
            want[r["topic"], r["topic_partition"], r["msg_offset"]] = (version, r["topic"] + ("-v4" if version == 4 else ""), value.get("event_id"), value.get("session_id"), value.get("channel"), version == 4)
    got = {}
    for r in events.upcast_schema_versions(spark, root).collect():
        got[r["topic"], r["topic_partition"], r["msg_offset"]] = (r["schema_id"], r["target_topic"], r["event_id"], r["session_id"], r["channel"])
        assert r["schema_id"] < 4 or r["user_id"] is None
    assert got == {k: v[:5] for k, v in want.items()}


def test_items_of_labeled_mails_are_extracted(spark):
    root = data_root("sf0.01")
    lines = defaultdict(set)
    for r in tenders.extract_tender_items(spark, root).collect():
        lines[r["mail_id"]].add(float(r["qty"]))
    labeled = [r for r in spark.read.parquet(f"{root}/tender_mails.parquet").collect() if r["labeled_lines"]]
    found = [label["qty"] in lines[r["mail_id"]] for r in labeled for label in r["labeled_lines"]]
    assert found and all(found)
