"""Event jobs against a plain-Python reading of the event contract."""
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import assert_same, data_root, duck, norm

from tarn.plans import events

TYPES = {"PageViewed", "UserLoggedIn", "ItemAddedToCart", "SearchPerformed", "OrderPlaced", "UserRegistered",
         "PaymentFailed", "UserLoggedOut"}
TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$", re.ASCII)


def _obj(b):
    try:
        v = json.loads(b.decode("utf-8"))
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def _int(v, k):
    x = v.get(k)
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def _str(v, k):
    x = v.get(k)
    return x if isinstance(x, str) else None


def _ts(v):
    s = _str(v, "timestamp")
    if s is None or not TS.match(s):
        return None
    fmt = "%Y-%m-%dT%H:%M:%S.%fZ" if "." in s else "%Y-%m-%dT%H:%M:%SZ"
    try:
        return dt.datetime.strptime(s, fmt)
    except ValueError:
        return None


def reference(root):
    rows = pq.read_table(f"{root}/event_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["topic_partition"], r["msg_offset"]), r)
    out = []
    for key, r in seen.items():
        v = _obj(r["msg_value"])
        if v is None:
            out.append((key, r, None, ["not_json"]))
            continue
        sid = _int(v, "schema_id")
        reasons = []
        if sid is None or not 1 <= sid <= 4:
            reasons.append("bad_schema_id")
        if not _str(v, "event_id"):
            reasons.append("missing_event_id")
        et = _str(v, "event_type")
        if not (et in TYPES or (et == "ItemShared" and sid is not None and sid >= 3)):
            reasons.append("bad_event_type")
        ok_user = (sid is not None and 1 <= sid <= 3 and bool(_str(v, "user_id"))) or (
            sid == 4 and _int(v, "uid") is not None)
        if not ok_user:
            reasons.append("bad_user")
        if _ts(v) is None:
            reasons.append("bad_timestamp")
        out.append((key, r, v, reasons))
    return out


def clean_reference(root):
    best = {}
    for key, r, v, reasons in reference(root):
        if reasons:
            continue
        arrival = (r["broker_ts"].replace(tzinfo=None), *key)
        sid = _int(v, "schema_id")
        user = str(_int(v, "uid")) if sid == 4 else _str(v, "user_id")
        ev = dict(event_id=_str(v, "event_id"), topic=key[0], topic_partition=key[1], msg_offset=key[2],
                  user_id=user, event_type=_str(v, "event_type"), event_time=_ts(v),
                  broker_ts=r["broker_ts"].replace(tzinfo=None), channel=_str(v, "channel"), value=v,
                  arrival=arrival)
        cur = best.get(ev["event_id"])
        if cur is None or arrival < cur["arrival"]:
            best[ev["event_id"]] = ev
    return list(best.values())


SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_validate(spark, scale):
    root = data_root(scale)
    got = {(r[0], r[1], r[2]): (r[3], list(r[4])) for r in events.validate_event_contract(spark, root).collect()}
    ref = {k: (not reasons, reasons) for k, _, _, reasons in reference(root)}
    assert got == ref


@pytest.mark.parametrize("scale", SCALES)
def test_dedupe(spark, scale):
    root = data_root(scale)
    got = {r["event_id"]: (r["topic"], r["topic_partition"], r["msg_offset"], r["user_id"], r["event_type"],
                           norm(r["event_time"]))
           for r in events.dedupe_retry_events(spark, root).collect()}
    ref = {e["event_id"]: (e["topic"], e["topic_partition"], e["msg_offset"], e["user_id"], e["event_type"],
                           e["event_time"]) for e in clean_reference(root)}
    assert got == ref


@pytest.mark.parametrize("scale", SCALES)
def test_running_count_and_ordering(spark, scale):
    root = data_root(scale)
    clean = clean_reference(root)
    by_user = defaultdict(list)
    for e in clean:
        by_user[e["user_id"]].append(e)
    want_rc, want_seq = {}, {}
    for u, evs in by_user.items():
        for i, e in enumerate(sorted(evs, key=lambda e: e["arrival"]), 1):
            want_rc[e["event_id"]] = i
        prev = None
        for i, e in enumerate(sorted(evs, key=lambda e: (e["event_time"], e["event_id"])), 1):
            want_seq[e["event_id"]] = (i, prev)
            prev = e["event_time"]
    got_rc = {r["event_id"]: r["running_count"] for r in events.running_count_per_event(spark, root).collect()}
    assert got_rc == want_rc
    got_seq = {r["event_id"]: (r["seq"], norm(r["prev_event_time"]))
               for r in events.event_time_ordering(spark, root).collect()}
    assert got_seq == want_seq


@pytest.mark.parametrize("scale", SCALES)
def test_count_windows_and_late_split(spark, scale):
    root = data_root(scale)
    clean = clean_reference(root)
    by_user = defaultdict(list)
    for e in clean:
        by_user[e["user_id"]].append(e)
    want = {}
    for u, evs in by_user.items():
        evs = sorted(evs, key=lambda e: (e["event_time"], e["event_id"]))
        for w in range(len(evs) // 100):
            block = evs[w * 100:(w + 1) * 100]
            want[(u, w)] = (block[0]["event_time"], block[-1]["event_time"],
                            sum(e["event_type"] == "OrderPlaced" for e in block))
    got = {(r["user_id"], r["window_index"]): (norm(r["first_event_time"]), norm(r["last_event_time"]), r["orders"])
           for r in events.count_windows(spark, root).collect()}
    assert got == want
    late = {}
    best = None
    for e in sorted(clean, key=lambda e: e["arrival"]):
        wm = best - dt.timedelta(seconds=5) if best is not None else None
        is_late = wm is not None and e["event_time"] < wm
        ms = (wm - e["event_time"]) // dt.timedelta(milliseconds=1) if is_late else 0
        late[e["event_id"]] = (is_late, ms)
        best = e["event_time"] if best is None else max(best, e["event_time"])
    got_late = {r["event_id"]: (r["is_late"], r["lateness_ms"]) for r in events.late_event_split(spark, root).collect()}
    assert got_late == late


@pytest.mark.parametrize("scale", SCALES)
def test_windows_sessions_totals(spark, scale):
    root = data_root(scale)
    clean = clean_reference(root)
    epoch = dt.datetime(1970, 1, 1)
    tumble = Counter()
    for e in clean:
        s = epoch + dt.timedelta(seconds=((e["event_time"] - epoch) // dt.timedelta(seconds=10)) * 10)
        tumble[(e["user_id"], s)] += 1
    got = {(r["user_id"], norm(r["window_start"])): r["events"] for r in events.tumbling_window_counts(spark, root).collect()}
    assert got == dict(tumble)
    by_user = defaultdict(list)
    for e in clean:
        by_user[e["user_id"]].append(e["event_time"])
    sess = {}
    for u, ts in by_user.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > dt.timedelta(minutes=30):
                sess[(u, start)] = (last + dt.timedelta(minutes=30), n)
                start, n = t, 0
            last = t
            n += 1
        sess[(u, start)] = (last + dt.timedelta(minutes=30), n)
    got = {(r["user_id"], norm(r["session_start"])): (norm(r["session_end"]), r["events"])
           for r in events.session_windows(spark, root).collect()}
    assert got == sess
    totals = {}
    for e in clean:
        t = totals.setdefault(e["event_type"], [0, set(), e["event_time"], e["event_time"]])
        t[0] += 1
        t[1].add(e["user_id"])
        t[2], t[3] = min(t[2], e["event_time"]), max(t[3], e["event_time"])
    got = {r["event_type"]: (r["events"], r["users"], norm(r["first_event_time"]), norm(r["last_event_time"]))
           for r in events.keyed_running_totals(spark, root).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in totals.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_properties(spark, scale):
    root = data_root(scale)
    want = set()
    for e in clean_reference(root):
        p = e["value"].get("properties")
        if isinstance(p, dict):
            for k, x in p.items():
                if x is None:
                    txt = None
                elif isinstance(x, str):
                    txt = x
                else:
                    txt = json.dumps(x, separators=(",", ":"), ensure_ascii=False)
                want.add((e["event_id"], k, txt))
    got = {tuple(r) for r in events.flatten_event_properties(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_rekey_laws(spark, scale):
    rows = events.rekey_topic(spark, data_root(scale)).collect()
    part = {}
    for r in rows:
        assert 0 <= r["new_partition"] < 24
        assert part.setdefault(r["new_key"], r["new_partition"]) == r["new_partition"]


@pytest.mark.parametrize("scale", SCALES)
def test_encode_round_trip(spark, scale):
    root = data_root(scale)
    got = events.encode_event_messages(spark, root).collect()
    src = pq.read_table(f"{root}/user_events.parquet").to_pylist()
    assert len(got) == len(src)
    decoded = Counter()
    for r in got:
        v = json.loads(bytes(r["msg_value"]).decode("utf-8"))
        key = bytes(r["msg_key"]).decode("utf-8")
        assert key == f"{v['user_id']}:{v['event_date']}"
        decoded[tuple(sorted(v.items()))] += 1
    want = Counter()
    for s in src:
        d = {k: (x.isoformat() if isinstance(x, dt.date) and not isinstance(x, dt.datetime) else x)
             for k, x in s.items()}
        for k in ("created_at", "ingested_at"):
            if d[k] is not None:
                d[k] = d[k].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        want[tuple(sorted(d.items()))] += 1
    assert decoded == want


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (events.ingestion_time_counts, events.INGESTION_TIME_COUNTS_SQL),
    (events.partition_balance, events.PARTITION_BALANCE_SQL),
    (events.hot_key_report, events.HOT_KEY_REPORT_SQL),
], ids=["ingestion_time_counts", "partition_balance", "hot_key_report"])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root, sql))


@pytest.mark.parametrize("scale", SCALES)
def test_read_event_topic_stream(spark, scale):
    root = data_root(scale)
    want = {}
    for key, r, v, _ in reference(root):
        if v is None:
            want[key] = (None, None, None, None, None)
            continue
        sid = _int(v, "schema_id")
        user = str(_int(v, "uid")) if sid == 4 and _int(v, "uid") is not None else (
            None if sid == 4 else _str(v, "user_id"))
        want[key] = (sid, _str(v, "event_id"), user, _ts(v), _str(v, "channel"))
    got = {(r["topic"], r["topic_partition"], r["msg_offset"]):
           (r["schema_id"], r["event_id"], r["user_id"], norm(r["event_time"]), r["channel"])
           for r in events.read_event_topic(spark, root).collect()}
    assert got == want


def test_rekey_custom_partitioner_and_time_modes(spark):
    from pyspark.sql import functions as F

    from tarn.operators import events as ops

    df = spark.createDataFrame([("e1", "s1", "u1"), ("e2", None, "u1"), ("e3", "", "u2")],
                               "event_id string, session_id string, user_id string")
    out = {r["event_id"]: (r["new_key"], r["new_partition"])
           for r in ops.rekey(df, 4, partitioner=lambda k, n: F.pmod(F.length(k), F.lit(n))).collect()}
    assert out == {"e1": ("s1", 2), "e2": ("u1", 2), "e3": ("u2", 2)}
    ts = spark.createDataFrame([("2026-01-01 00:00:00",)], "t string").select(
        F.to_timestamp("t").alias("event_time"), F.to_timestamp("t").alias("broker_ts"))
    assert "ts" in ops.with_time(ts, "ingestion").columns
    with pytest.raises(ValueError):
        ops.with_time(ts, "wall")
