"""Tender intake: requests for quotation by e-mail -> plain text -> line items -> catalog decisions ->
CRM payloads, with account matching, review routing, delivery and intake metrics.

Reads ``tender_mails``, ``catalog_skus`` and ``crm_accounts``.  The DataFrame
functions take item tables with ``mail_id``, a line key, ``raw_mention``,
``normalized_name``, ``qty`` and ``unit`` so that any extractor can feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import documents as docs
from tarn.operators import matching as mt
from tarn.operators import payloads as pl
from tarn.operators.governance import redact_pii
from tarn.sources.files import stage
from tarn.sources.tables import load

KEYS = ["mail_id", "line_no"]


def _mails(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tender_mails")


def parse_tender_mails(spark: SparkSession, root: str) -> DataFrame:
    """Each tender mail as one plain-text document (body or plain HTML, then text attachments)."""
    return docs.parse_mails(_mails(spark, root))


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed mail substituted into the extraction prompt under a 2,000-token cap."""
    return docs.render_prompts(parse_tender_mails(spark, root))


def extract_tender_items(spark: SparkSession, root: str) -> DataFrame:
    """Line items of every parsed mail, with personal data masked before extraction."""
    parsed = parse_tender_mails(spark, root)
    masked, _ = redact_pii(F.col("text"))
    return docs.extract_items(parsed.select("mail_id", masked.alias("text")))


def apply_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Mail lines with customer wording replaced by catalog wording (aliases -> category)."""
    mails = _mails(spark, root).where(F.col("body_text").isNotNull())
    lines = mails.select("mail_id", F.posexplode(F.split("body_text", "\n")).alias("line_index", "original"))
    out = mt.apply_synonyms(lines.withColumn("line_index", F.col("line_index").cast("int")),
                            load(spark, root, "catalog_skus"))
    return out.select("mail_id", "line_index", "original", "normalized")


def generate_candidates(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k catalog candidates per extracted line item, lexical and vector recall fused by rank."""
    return mt.generate_candidates(extract_tender_items(spark, root), load(spark, root, "catalog_skus"), k)


def match_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The CRM customer of each tender, by quoted customer number or unique sender domain."""
    return mt.match_accounts(_mails(spark, root), load(spark, root, "crm_accounts"))


MATCH_ACCOUNTS_SQL = """
WITH m AS (SELECT mail_id, trim(account_ref) AS ref,
                  lower(regexp_replace(split_part(sender, '@', -1), '>+$', '')) AS dom FROM tender_mails),
d AS (SELECT lower(email_domain) AS dom, min(account_id) AS account_id, min(external_id) AS external_id
      FROM crm_accounts WHERE active AND email_domain IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT m.mail_id, coalesce(a.account_id, d.account_id) AS account_id, coalesce(a.external_id, d.external_id) AS external_id,
       CASE WHEN a.account_id IS NOT NULL THEN 'external_id' WHEN d.account_id IS NOT NULL THEN 'domain' END AS method
FROM m LEFT JOIN crm_accounts a ON a.external_id = m.ref LEFT JOIN d ON d.dom = m.dom
"""


# ---- decisions from an item table ------------------------------------------------------------------


def scored_pairs(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every candidate of every item (active SKUs of the item's category) with its score."""
    pairs = mt.category_candidates(items, catalog)
    return pairs.withColumn("score", mt.score_candidate(F.col("normalized_name"), F.col("unit"), F.col("sku_name")))


def decisions(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """One catalog decision per item."""
    return mt.best_candidate(items, scored_pairs(items, catalog), KEYS)


def customers(spark: SparkSession, root: str) -> DataFrame:
    """(mail_id, customer_id, currency) of each mail's matched account."""
    accounts = load(spark, root, "crm_accounts")
    m = mt.match_accounts(_mails(spark, root), accounts)
    cur = accounts.select(F.col("account_id").alias("__acc"), F.col("currency").alias("currency"))
    j = m.join(cur, F.col("account_id") == F.col("__acc"), "left")
    return j.select("mail_id", F.col("external_id").alias("customer_id"), "currency")


def labeled_mails(spark: SparkSession, root: str) -> DataFrame:
    return _mails(spark, root).where(F.col("labeled_lines").isNotNull())


def quote_payloads(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """One generic quote payload per labeled mail from its catalog decisions."""
    d = decisions(items, load(spark, root, "catalog_skus"))
    return pl.quote_payloads(labeled_mails(spark, root), d, items, customers(spark, root))


def composite_payloads(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """One all-or-none composite CRM request per labeled mail."""
    d = decisions(items, load(spark, root, "catalog_skus"))
    return pl.composite_payloads(labeled_mails(spark, root), d, items, customers(spark, root))


def crm_payloads(spark: SparkSession, root: str, items: DataFrame, provider: str = "SalesForce") -> DataFrame:
    """Each labeled mail's payload from the builder its provider selects."""
    d = decisions(items, load(spark, root, "catalog_skus"))
    return pl.crm_payloads(labeled_mails(spark, root), d, items, customers(spark, root), provider)


def review_queue(spark: SparkSession, root: str, items: DataFrame, corrections: DataFrame) -> DataFrame:
    """Low-confidence decisions with their top candidates and the reviewer's correction."""
    cat = load(spark, root, "catalog_skus")
    scored = scored_pairs(items, cat)
    return mt.review_queue(mt.best_candidate(items, scored, KEYS), scored, corrections)


def extraction_metrics(spark: SparkSession, root: str, items: DataFrame, golden: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the decisions against the confirmed lines."""
    return mt.extraction_metrics(decisions(items, load(spark, root, "catalog_skus")), golden)


def intake_metrics(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """Weekly mails, labeled mails, decisions and confidence histogram."""
    return mt.intake_metrics(_mails(spark, root), decisions(items, load(spark, root, "catalog_skus")))


def quote_value_by_account(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """Monthly list-price value of the matched tender lines per CRM account."""
    cat = load(spark, root, "catalog_skus")
    d = decisions(items, cat).where(F.col("candidate_sku").isNotNull())
    m = mt.match_accounts(_mails(spark, root), load(spark, root, "crm_accounts")).select("mail_id", "account_id")
    months = _mails(spark, root).select("mail_id", F.date_format("received_at", "yyyy-MM").alias("month"))
    prices = cat.select(F.col("sku").alias("candidate_sku"), "list_price")
    qty = items.select(*KEYS, "qty")
    j = (d.join(qty, KEYS, "left").join(m, "mail_id", "left").join(months, "mail_id")
         .join(prices, "candidate_sku", "left"))
    priced = F.col("list_price").isNotNull()
    # exact decimal products, so the sum does not depend on the order rows arrive in
    value = F.sum(F.when(priced, F.col("qty").cast("decimal(18,3)") * F.col("list_price")))
    return j.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(priced).alias("priced_lines"),
        F.coalesce(value, F.lit(0)).cast("decimal(20,2)").alias("value"))


def deliver_payloads(spark: SparkSession, root: str, transport=None) -> DataFrame:
    """The end-to-end payloads sent through a transport (offline: a JSON-validating stand-in)."""
    quotes = tender_mails_to_quotes(spark, root)
    return pl.deliver(quotes, transport)


def tender_mails_to_quotes(spark: SparkSession, root: str, provider: str = "generic") -> DataFrame:
    """End to end: parse, extract, generate and score candidates, decide, match the account, build payloads."""
    cat = load(spark, root, "catalog_skus")
    items = stage(extract_tender_items(spark, root), "tender_items").withColumnRenamed("line_index", "line_no")
    cands = mt.generate_candidates(items.withColumnRenamed("line_no", "line_index"), cat, 10)
    names = cat.select("sku", "sku_name", F.col("unit").alias("sku_unit"), "list_price")
    pairs = (cands.withColumnRenamed("line_index", "line_no").join(names, "sku")
             .join(items.select(*KEYS, "normalized_name", "unit"), KEYS))
    scored = pairs.withColumn("score", mt.score_candidate(F.col("normalized_name"), F.col("unit"), F.col("sku_name")))
    decided = mt.best_candidate(items, scored, KEYS, first="rank")
    mails = _mails(spark, root)
    out = pl.crm_payloads(mails, decided, items, customers(spark, root), provider)
    n_lines = decided.groupBy("mail_id").agg(F.count_if(F.col("candidate_sku").isNotNull()).alias("mapped_lines"))
    return out.join(n_lines, "mail_id", "left").select(
        "mail_id", "builder", "payload", F.coalesce(F.col("mapped_lines"), F.lit(0)).alias("mapped_lines"))


def delivery_metrics(spark: SparkSession, root: str, transport=None) -> DataFrame:
    """Per ISO week of receipt: payloads sent, delivered, failed, retried and the mean attempts."""
    statuses = deliver_payloads(spark, root, transport)
    weeks = _mails(spark, root).select("mail_id", F.to_date(F.date_trunc("week", "received_at")).alias("week_start"))
    j = statuses.join(weeks, "mail_id")
    return j.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if("delivered").alias("delivered"),
        F.count_if(~F.col("delivered")).alias("failed"), F.count_if(F.col("attempts") > 1).alias("retried"),
        F.avg("attempts").alias("mean_attempts"))


def intake_turnaround_and_cost(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """Weekly turnaround and model cost of the tender intake, from the log of its runs."""
    return mt.intake_turnaround(load(spark, root, "tender_mails"), runs)
