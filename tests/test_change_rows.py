"""Rows of change messages against the columns that the messages declare, and the history of those columns."""
import json

import pytest
from conftest import data_root

from tarn.operators.cdc import row_violations, schema_history
from tarn.plans import cdc


def plain_reasons(text):
    try:
        message = json.loads(text)
        declared = next((f.get("fields") for f in message["schema"]["fields"] if f["field"] == "after"), None)
        row = message["payload"].get("after") or message["payload"].get("before")
    except (ValueError, KeyError, TypeError):
        return ["unreadable"]
    if not declared or row is None:
        return ["unreadable"]
    fits = {"int64": lambda v: isinstance(v, int) and not isinstance(v, bool), "string": lambda v: isinstance(v, str), "boolean": lambda v: isinstance(v, bool)}
    out = [f"undeclared:{k}" for k in row if k not in {c["field"] for c in declared}]
    for c in declared:
        value = row.get(c["field"])
        if value is None:
            out += [f"missing:{c['field']}"] if c.get("optional") is False else []
        elif not fits.get(c["type"], lambda v: True)(value):
            out.append(f"type:{c['field']}")
    return sorted(out)


def message(columns, after, before=None):
    fields = [{"type": t, "optional": o, "field": n} for n, t, o in columns]
    return json.dumps({"schema": {"fields": [{"field": "before", "fields": fields}, {"field": "after", "fields": fields}]}, "payload": {"after": after, "before": before}})


COLUMNS = [("id", "int64", False), ("name", "string", True), ("ok", "boolean", True), ("size", "double", True)]
# deliberately broken messages, made up for the test
VALUES = [
    message(COLUMNS, {"id": 1, "name": "a", "ok": True, "size": 1.5}), message(COLUMNS, {"id": "1", "name": 5, "ok": "true", "size": "x"}), message(COLUMNS, {"id": 1.5}),
    message(COLUMNS, {"name": None, "Id": 3, "other": {"a": [1]}}), message(COLUMNS, None, {"id": 4}), message(COLUMNS, None), message([], {"id": 1}), message(COLUMNS, {"id": None}),
    message(COLUMNS, {"id": 2**62, "name": "1", "ok": 1}), "not json", "[1]", "", "{}", '{"payload": {"after": {"id": 1}}}', message(COLUMNS, {"id": True, "name": {"a": 1}}),
]


def test_reasons_equal_a_plain_check(spark):
    df = spark.createDataFrame(list(enumerate(VALUES)), "n int, msg_value string")
    for r in row_violations(df).collect():
        assert list(r["reasons"]) == plain_reasons(r["msg_value"]), r["msg_value"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_log_rows(spark, scale):
    root = data_root(scale)
    log = {(r["topic"], r["topic_partition"], r["msg_offset"]): r["msg_value"] for r in spark.read.parquet(f"{root}/change_log.parquet").collect()}
    got = cdc.validate_change_rows(spark, root).collect()
    assert len(got) == cdc.route_cdc_topics(spark, root).count()
    for r in got:
        want = plain_reasons(log[r["topic"], r["topic_partition"], r["msg_offset"]])
        assert list(r["reasons"]) == want and r["is_valid"] == (not want)


def test_schema_versions(spark):
    first, second = [("id", "int64", False), ("a", "string", True)], [("id", "string", False), ("b", "string", True)]
    rows = [("t", 3, message(first, {"id": 1})), ("t", 5, message(second, {"id": "1"})), ("t", 9, message(first, {"id": 1})), ("u", 1, message(second, None)), ("t", 2, "{}")]
    df = spark.createDataFrame(rows, "topic string, s long, msg_value string").selectExpr("topic", "timestamp_seconds(s) AS broker_ts", "msg_value")
    got = schema_history(df).selectExpr("topic", "version", "columns", "unix_seconds(first_seen)", "unix_seconds(last_seen)", "messages", "added", "removed", "changed").collect()
    assert sorted(map(tuple, got)) == [
        ("t", 1, ["id int64", "a string null"], 3, 9, 2, [], [], []),
        ("t", 2, ["id string", "b string null"], 5, 5, 1, ["b"], ["a"], ["id"]),
        ("u", 1, ["id string", "b string null"], 1, 1, 1, [], [], []),
    ]


def test_a_new_column_makes_a_version(spark):
    got = [r for r in cdc.source_schema_history(spark, data_root("sf0.01")).collect() if r["topic"] == "shopdb.public.customers"]
    assert [(r["version"], r["added"], r["removed"], r["changed"]) for r in sorted(got, key=lambda r: r["version"])] == [(1, [], [], []), (2, ["phone"], [], [])]
