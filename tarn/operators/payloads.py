"""CRM payloads per tender: a generic quote, or an all-or-none composite request, and delivery.

Payloads are assembled per mail with ``collect_list`` of ``(position, line)``
structs sorted by position (a mail's lines are few), rendered with
``to_json`` and delivered through an injected transport.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

NOTES = "Auto-generated from tender intake"
DEFAULT_CURRENCY = "EUR"
API = "/services/data/v59.0"
SALESFORCE_DEFAULTS = {
    "opportunity_name": "Tender {mail_id}",
    "close_days": 30,
    "stage_name": "Qualification",
    "pricebook_id": "01s000000000001AAA",
}


def decision_lines(decisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Decisions with their line's quantity and unit and the line's position among the mail's lines."""
    # a mail's lines are few, so the per-mail window is small
    pos = F.row_number().over(Window.partitionBy("mail_id").orderBy("line_no")) - 1
    ln = lines.select("mail_id", "line_no", "qty", "unit").withColumn("position", pos)
    return decisions.join(ln, ["mail_id", "line_no"], "left")


def _items(d: DataFrame) -> DataFrame:
    """Per mail: the mapped lines in line order as quote items."""
    item = F.struct(
        F.col("line_no"), F.col("position"),
        F.col("candidate_sku").alias("sku"), F.col("candidate_name").alias("name"),
        F.coalesce(F.col("qty"), F.lit(1.0)).cast("double").alias("qty"),
        F.coalesce(F.col("unit"), F.lit("pcs")).alias("unit"),
        F.lit(None).cast("double").alias("price"), F.col("confidence").cast("double").alias("confidence"))
    mapped = d.where(F.col("candidate_sku").isNotNull())
    return mapped.groupBy("mail_id").agg(F.sort_array(F.collect_list(item)).alias("__lines"))


def quote_payloads(mails: DataFrame, decisions: DataFrame, lines: DataFrame, customers: DataFrame,
                   currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Per mail: customer id, currency, mapped items (sku, name, qty, unit, price, confidence), notes.

    ``customers`` holds (mail_id, customer_id, currency) of the matched
    account; unmatched mails use ``currency``.  Unmapped lines are skipped; a
    mail without mapped lines still gets a payload with an empty list.
    """
    d = decision_lines(decisions, lines)
    items = _items(d)
    j = mails.select("mail_id").join(items, "mail_id", "left").join(customers, "mail_id", "left")
    shaped = F.transform(F.coalesce(F.col("__lines"), F.array()), lambda l: F.struct(
        l["sku"].alias("sku"), l["name"].alias("name"), l["qty"].alias("qty"), l["unit"].alias("unit"),
        l["price"].alias("price"), l["confidence"].alias("confidence")))
    return j.select("mail_id", F.col("customer_id"), F.coalesce(F.col("currency"), F.lit(currency)).alias("currency"),
                    shaped.alias("items"), F.lit(NOTES).alias("notes"))


def quote_json(quotes: DataFrame) -> Column:
    """A quote row as JSON text, NULL fields kept (so ``price`` stays)."""
    return F.to_json(F.struct("customer_id", "currency", "items", "notes"), {"ignoreNullFields": "false"})


def soql_literal(sku: Column) -> Column:
    """A SKU as a quoted SOQL string literal: each quote or backslash gets a backslash."""
    escaped = F.replace(sku, F.lit("\\"), F.lit("\\\\"))
    return F.replace(escaped, F.lit("'"), F.lit("\\'"))


def composite_payloads(mails: DataFrame, decisions: DataFrame, lines: DataFrame, customers: DataFrame,
                       opportunity_name: str = SALESFORCE_DEFAULTS["opportunity_name"],
                       close_days: int = SALESFORCE_DEFAULTS["close_days"],
                       stage_name: str = SALESFORCE_DEFAULTS["stage_name"],
                       pricebook_id: str = SALESFORCE_DEFAULTS["pricebook_id"]) -> DataFrame:
    """Per mail: an all-or-none composite request — the opportunity, then per mapped line a price-book
    lookup followed by the line item that refers to it.  ``idx`` is the line's position among all of
    the mail's lines, so ids stay stable when unmapped lines are skipped."""
    for name, v in [("opportunity_name", opportunity_name), ("close_days", close_days), ("stage_name", stage_name),
                    ("pricebook_id", pricebook_id)]:
        if v is None or str(v).strip() == "":
            raise ValueError(f"composite payloads need a non-empty {name}")
    d = decision_lines(decisions, lines)
    items = _items(d)
    j = mails.select("mail_id", "received_at").join(items, "mail_id", "left").join(customers, "mail_id", "left")
    opp_body = F.struct(
        F.replace(F.lit(opportunity_name), F.lit("{mail_id}"), F.col("mail_id").cast("string")).alias("Name"),
        F.lit(stage_name).alias("StageName"),
        F.date_format(F.date_add(F.to_date("received_at"), int(close_days)), "yyyy-MM-dd").alias("CloseDate"),
        F.lit(pricebook_id).alias("Pricebook2Id"), F.col("customer_id").alias("Account__c"),
        F.lit("Tender Intake").alias("Source__c"))
    opp = F.to_json(F.struct(F.lit("POST").alias("method"), F.lit(f"{API}/sobjects/Opportunity").alias("url"),
                             F.lit("refOpp").alias("referenceId"), opp_body.alias("body")),
                    {"ignoreNullFields": "false"})

    def requests(l):
        idx = l["position"].cast("string")
        query = F.concat(F.lit("SELECT Id FROM PricebookEntry WHERE Product2.ExternalId__c='"), soql_literal(l["sku"]),
                         F.lit(f"' AND Pricebook2Id='{pricebook_id}' LIMIT 1"))
        lookup = F.to_json(F.struct(F.lit("GET").alias("method"),
                                    F.concat(F.lit(f"{API}/query?q="), F.url_encode(query)).alias("url"),
                                    F.concat(F.lit("refPbe"), idx).alias("referenceId")))
        line = F.to_json(F.struct(
            F.lit("POST").alias("method"), F.lit(f"{API}/sobjects/OpportunityLineItem").alias("url"),
            F.concat(F.lit("refLine"), idx).alias("referenceId"),
            F.struct(F.lit("@{refOpp.id}").alias("OpportunityId"),
                     F.concat(F.lit("@{refPbe"), idx, F.lit(".id}")).alias("PricebookEntryId"),
                     l["qty"].alias("Quantity")).alias("body")))
        return F.array(lookup, line)

    reqs = F.concat(F.array(opp), F.flatten(F.transform(F.coalesce(F.col("__lines"), F.array()), requests)))
    payload = F.concat(F.lit('{"allOrNone":true,"compositeRequest":['), F.array_join(reqs, ","), F.lit("]}"))
    return j.select("mail_id", payload.alias("payload"))


def crm_payloads(mails: DataFrame, decisions: DataFrame, lines: DataFrame, customers: DataFrame,
                 provider: str, currency: str = DEFAULT_CURRENCY, **params) -> DataFrame:
    """Dispatch by provider name (case-insensitive): ``salesforce`` builds composite requests (its four
    parameters must be non-empty, checked before any row), anything else the generic quote."""
    if (provider or "").strip().lower() == "salesforce":
        merged = {**SALESFORCE_DEFAULTS, **params}
        out = composite_payloads(mails, decisions, lines, customers, **merged)
        return out.select("mail_id", F.lit("salesforce").alias("builder"), "payload")
    q = quote_payloads(mails, decisions, lines, customers, currency)
    return q.select("mail_id", F.lit("generic").alias("builder"), quote_json(q).alias("payload"))


DELIVERY_SCHEMA = StructType([
    StructField("mail_id", LongType()), StructField("idempotency_key", StringType()),
    StructField("attempts", IntegerType()), StructField("status_code", IntegerType()),
    StructField("delivered", BooleanType()), StructField("error", StringType()),
])
TRANSPORT_ERROR = 599


def validating_transport(payload: str, key: str) -> tuple[int, str]:
    """Offline transport: accepts (202) any payload that parses as JSON, rejects (400) the rest."""
    try:
        json.loads(payload)
    except (TypeError, ValueError) as exc:
        return 400, f"invalid JSON: {exc}"
    return 202, "accepted"


def deliver(payloads: DataFrame, transport: Callable[[str, str], tuple[int, str]] | None = None,
            retries: int = 4, backoff_s: float = 0.5, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send each payload through ``transport(payload, idempotency_key)``; retry 429 and 5xx with
    exponential backoff; one status row per payload.  An exception of the transport counts as status 599.
    The idempotency key (SHA-256 of mail id and payload) lets the receiver drop a resend after a task retry."""
    send = transport or validating_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for mail, payload in zip(pdf["mail_id"], pdf["payload"]):
                key = hashlib.sha256(f"{mail}:{payload or ''}".encode()).hexdigest()
                status, err, attempt = None, None, 0
                while attempt <= retries:
                    attempt += 1
                    try:
                        status, err = send(payload, key)
                    except Exception as exc:
                        status, err = TRANSPORT_ERROR, str(exc)
                    if status != 429 and status < 500:
                        break
                    if attempt <= retries:
                        sleep(backoff_s * (2 ** (attempt - 1)))
                ok = status is not None and 200 <= status < 300
                out.append((int(mail), key, attempt, status, ok, None if ok else err))
            yield pd.DataFrame(out, columns=[f.name for f in DELIVERY_SCHEMA.fields])

    return payloads.select("mail_id", "payload").mapInPandas(run, DELIVERY_SCHEMA)
