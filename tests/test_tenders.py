import re

import pyarrow.parquet as pq
import pytest
from conftest import assert_same, data_root, duck

from tarn.plans import tenders

SCALES = ["sf0.001", "odd"]


def _plain(html):
    t = re.sub(r"(?i)<br\s*/?>|</p\s*>|</tr\s*>", "\n", html)
    t = re.sub(r"(?i)</td\s*>", " ", t)
    t = re.sub(r"<[^>]*>", "", t)
    for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]:
        t = t.replace(a, b)
    return t


def _collapse(t):
    return " ".join(t.split())


@pytest.mark.parametrize("scale", SCALES)
def test_parse_and_prompts(spark, scale):
    root = data_root(scale)
    want = {}
    for m in pq.read_table(f"{root}/tender_mails.parquet").to_pylist():
        body = m["body_text"] if m["body_text"] is not None else (_plain(m["body_html"]) if m["body_html"] is not None else "")
        atts = m["attachments"] or []
        for a in atts:
            if (a["mime_type"] or "").startswith("text/"):
                body += "\n\n" + a["content"].decode("utf-8")
        want[m["mail_id"]] = (_collapse(body), sum(1 for a in atts if not (a["mime_type"] or "").startswith("text/")))
    got = {r["mail_id"]: (_collapse(r["text"]), r["unparsed_attachments"])
           for r in tenders.parse_tender_mails(spark, root).collect()}
    assert got == want
    prompts = {r["mail_id"]: r for r in tenders.render_prompts(spark, root).collect()}
    for mid, (text, _) in want.items():
        toks = text.split()
        p = prompts[mid]
        assert p["tokens"] == min(len(toks), 2000) and p["truncated"] == (len(toks) > 2000)
        assert p["prompt"] == "Extract every requested product as JSON items.\n\nDocument:\n" + " ".join(toks[:2000])


@pytest.mark.parametrize("scale", SCALES)
def test_match_accounts(spark, scale):
    root = data_root(scale)
    assert_same(tenders.match_accounts(spark, root), duck(root, tenders.MATCH_ACCOUNTS_SQL))


@pytest.mark.parametrize("scale", SCALES)
def test_apply_synonyms(spark, scale):
    import regex

    root = data_root(scale)
    table = {}
    for s in pq.read_table(f"{root}/catalog_skus.parquet").to_pylist():
        for a in s["aliases"] or []:
            if a and (a not in table or s["category"] < table[a]):
                table[a] = s["category"]
    lower = {}
    for a, c in table.items():
        lower.setdefault(a.lower(), c)
    want = {}
    for m in pq.read_table(f"{root}/tender_mails.parquet").to_pylist():
        if m["body_text"] is None:
            continue
        for i, line in enumerate(m["body_text"].split("\n")):
            out, pos, hit = [], 0, False
            while pos < len(line):
                best = None
                for a in table:
                    end = pos + len(a)
                    if line[pos:end].lower() == a.lower() and (best is None or len(a) > len(best)):
                        before = line[pos - 1] if pos > 0 else ""
                        after = line[end] if end < len(line) else ""
                        if not regex.match(r"[\p{L}\p{Nd}]", before) and not regex.match(r"[\p{L}\p{Nd}]", after):
                            best = a
                if best:
                    out.append(lower[best.lower()])
                    pos += len(best)
                    hit = True
                else:
                    out.append(line[pos])
                    pos += 1
            if hit:
                want[(m["mail_id"], i)] = (line, "".join(out))
    got = {(r["mail_id"], r["line_index"]): (r["original"], r["normalized"])
           for r in tenders.apply_synonyms(spark, root).collect()}
    assert got == want


def test_delivery_retries(spark):
    from tarn.operators.payloads import deliver

    calls = {}

    def flaky(payload, key):
        # made-up transport for the test: fails twice with 503, then accepts
        calls[key] = calls.get(key, 0) + 1
        return (503, "busy") if calls[key] < 3 else (201, "ok")

    df = spark.createDataFrame([(1, '{"a":1}')], "mail_id long, payload string")
    r = deliver(df, flaky, retries=4, sleep=lambda s: None).collect()[0]
    assert (r["attempts"], r["status_code"], r["delivered"]) == (3, 201, True)


def test_end_to_end_runs(spark):
    out = tenders.tender_mails_to_quotes(spark, data_root("sf0.001"))
    assert out.count() == pq.read_metadata(f"{data_root('sf0.001')}/tender_mails.parquet").num_rows


def test_delivery_metrics_add_up(spark):
    root = data_root("sf0.001")
    out = tenders.delivery_metrics(spark, root).collect()
    mails = pq.read_metadata(f"{root}/tender_mails.parquet").num_rows
    assert sum(r["payloads"] for r in out) == mails
    assert all(r["delivered"] + r["failed"] == r["payloads"] for r in out)


def test_injected_attachment_parser(spark):
    from tarn.operators.documents import parse_mails

    # made-up mail and attachments for the test
    att = "array<struct<file_name:string,mime_type:string,content:binary>>"
    df = spark.createDataFrame(
        [(1, "Body", None, [("a.csv", "text/csv", b"x;1"), ("b.pdf", "application/pdf", b"%PDF"),
                            ("c.bin", "application/octet-stream", b"\x00")])],
        f"mail_id long, body_text string, body_html string, attachments {att}")
    out = parse_mails(df, parsers={"application/pdf": lambda b: "PDF TEXT"}).collect()[0]
    assert out["text"] == "Body\n\nx;1\n\nPDF TEXT"
    assert out["unparsed_attachments"] == 1


def test_delivery_retries_errors_and_keeps_mails_apart(spark):
    from tarn.operators.payloads import deliver

    def broken(payload, key):
        raise OSError("no route")

    df = spark.createDataFrame([(1, "{}"), (2, "{}")], "mail_id long, payload string")
    got = deliver(df, broken, retries=2, sleep=lambda s: None).collect()
    assert [(r["attempts"], r["status_code"], r["delivered"]) for r in got] == [(3, 599, False)] * 2
    assert len({r["idempotency_key"] for r in got}) == 2
    assert [r["attempts"] for r in deliver(df, lambda p, k: (507, "full"), retries=1, sleep=lambda s: None).collect()] == [2, 2]


def test_review_queue_keeps_the_three_best(spark):
    from tarn.operators.matching import review_queue

    decisions = spark.createDataFrame([(1, 1, "b", 0.4), (1, 2, "a", 0.9), (2, 1, None, 0.0)],
                                      "mail_id long, line_no int, candidate_sku string, confidence double")
    scored = spark.createDataFrame([(1, 1, "d", 0.2), (1, 1, "c", 0.4), (1, 1, "b", 0.4), (1, 1, "a", 0.2), (1, 2, "a", 0.9)],
                                   "mail_id long, line_no int, sku string, score double")
    corrections = spark.createDataFrame([(1, 1, "b")], "mail_id long, line_no int, sku string")
    rows = review_queue(decisions, scored, corrections).collect()
    assert sorted((r["mail_id"], r["line_no"], r["candidates"], r["accepted"]) for r in rows) == [
        (1, 1, ["b", "c", "a"], True), (2, 1, [], False)]


def test_candidates_do_not_depend_on_the_block_size(spark, monkeypatch):
    from tarn.operators import matching

    # made-up catalog and lines for the test
    catalog = spark.createDataFrame(
        [("s1", "steel beam", ["girder"], True), ("s2", "steel pipe", None, True), ("s3", "copper pipe", ["tube"], True),
         ("s4", "steel beam", ["girder"], True), ("s5", "steel girder", [], False), ("s6", None, None, True)],
        "sku string, sku_name string, aliases array<string>, active boolean")
    items = spark.createDataFrame([(1, 0, "Steel girder", ""), (1, 1, "", "copper TUBE"), (2, 0, "Steel girder", None), (3, 0, None, None), (4, 0, "?", "")],
                                  "mail_id long, line_index int, normalized_name string, raw_mention string")
    whole = sorted(map(tuple, matching.generate_candidates(items, catalog).collect()))
    first = {(r[0], r[1]): r[3] for r in whole if r[2] == 1}
    assert first == {(1, 0): "s1", (1, 1): "s3", (2, 0): "s1"}
    assert [r[3] for r in whole if r[:2] == (1, 0)] == ["s1", "s4", "s2"]
    monkeypatch.setattr(matching, "BLOCK_SKUS", 2)
    assert sorted(map(tuple, matching.generate_candidates(items, catalog).collect())) == whole


def test_quotes_hold_the_labeled_products(spark):
    """The catalog lists many products under several SKUs, so a quote is right with any SKU of the product."""
    from pyspark.sql import functions as F

    root = data_root("sf0.01")
    names = spark.read.parquet(f"{root}/catalog_skus.parquet").select("sku", "sku_name")
    labels = spark.read.parquet(f"{root}/tender_mails.parquet").select("mail_id", F.explode("labeled_lines").alias("l")).select(
        "mail_id", "l.sku").join(names, "sku").select("mail_id", "sku_name").distinct()
    quoted = tenders.tender_mails_to_quotes(spark, root).select(
        "mail_id", F.explode(F.regexp_extract_all("payload", F.lit("SKU-[0-9]+"), F.lit(0))).alias("sku"))
    right = labels.join(quoted.join(names, "sku").select("mail_id", "sku_name").distinct(), ["mail_id", "sku_name"]).count()
    assert right >= 0.8 * labels.count(), (right, labels.count())
