"""Catalog matching for tender lines: synonyms, candidate generation, scoring, one decision per line,
eligibility, review routing, customer matching and quality metrics.

The catalog is searched in blocks of bounded size, and the alias table is broadcast
after a size check; Spark picks the plan of every join.  Items grow with the
mail volume and are never collected.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from tarn.functions.text import vectorize
from tarn.sources.files import stage

RATIONALE = "toy matcher: lexical + hints"
# Catalog-name hints that earn the standards bonus (matched anywhere, lower-cased).
STANDARD_HINTS = ["en 10060", "iso", "din"]
NAME_WEIGHT, HINT_WEIGHT, UNIT_WEIGHT = 0.6, 0.2, 0.2
REVIEW_THRESHOLD = 0.8
# Reference tables above this many rows are not broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def _bounded(df: DataFrame, what: str, max_rows: int = MAX_BROADCAST_ROWS) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; too large to broadcast")
    return rows


def category_candidates(items: DataFrame, catalog: DataFrame, category_col: str = "category") -> DataFrame:
    """Candidate pairs: every active catalog SKU of the item's category."""
    cat = catalog.where(F.col("active")).select(F.col("category").alias("__cat"), "sku", "sku_name",
                                                F.col("unit").alias("sku_unit"), "list_price")
    return items.join(cat, F.col(category_col) == F.col("__cat")).drop("__cat")


def score_candidate(normalized_name: Column, unit: Column, candidate_name: Column) -> Column:
    """Name containment (0.6), a standards hint in the candidate name (0.2), a unit (0.2); at most 1."""
    cand = F.lower(candidate_name)
    name_hit = (F.length(normalized_name) > 0) & F.coalesce(cand.contains(F.lower(normalized_name)), F.lit(False))
    hint = F.lit(False)
    for h in STANDARD_HINTS:
        hint = hint | F.coalesce(cand.contains(h), F.lit(False))
    has_unit = F.coalesce(F.length(unit) > 0, F.lit(False))
    score = (F.when(F.coalesce(name_hit, F.lit(False)), F.lit(NAME_WEIGHT)).otherwise(F.lit(0.0))
             + F.when(hint, F.lit(HINT_WEIGHT)).otherwise(F.lit(0.0))
             + F.when(has_unit, F.lit(UNIT_WEIGHT)).otherwise(F.lit(0.0)))
    return F.least(score, F.lit(1.0))


def best_candidate(items: DataFrame, scored: DataFrame, keys: Sequence[str] = ("mail_id", "line_no"),
                   first: str = "sku") -> DataFrame:
    """One decision per item: the highest score, ties to the first candidate in the order of ``first``.

    An item without candidates gets NULL sku and name and confidence 0.0.
    The choice is a partial aggregate (``min_by`` on ``(-score, first, sku)``).
    """
    keys = list(keys)
    pick = scored.groupBy(*keys).agg(
        F.min_by(F.struct(F.col("sku").alias("candidate_sku"), F.col("sku_name").alias("candidate_name"),
                          F.col("score").alias("confidence")),
                 F.struct((-F.col("score")).alias("neg"), F.col(first).alias("first"), F.col("sku"))).alias("__d"))
    j = items.select(*keys).join(pick, keys, "left")
    return j.select(*keys, F.col("__d.candidate_sku").alias("candidate_sku"),
                    F.col("__d.candidate_name").alias("candidate_name"),
                    F.coalesce(F.col("__d.confidence"), F.lit(0.0)).alias("confidence"),
                    F.lit(RATIONALE).alias("rationale"))


def eligible(pairs: DataFrame, item_unit: str = "unit") -> DataFrame:
    """Candidate pairs whose SKU is active, has a list price and the item's unit exactly."""
    return pairs.where(F.col("list_price").isNotNull() & (F.col("sku_unit") == F.col(item_unit)))


def review_queue(decisions: DataFrame, scored: DataFrame, corrections: DataFrame,
                 threshold: float = REVIEW_THRESHOLD, keys: Sequence[str] = ("mail_id", "line_no"),
                 top: int = 3) -> DataFrame:
    """Decisions below ``threshold`` with their top candidates and the reviewer's correction."""
    keys = list(keys)
    low = decisions.where(F.col("confidence") < threshold)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "sku"))
    tops = scored.select(*keys, "sku", place.alias("__place")).where(F.col("__place") <= top).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("__place", "sku"))).alias("__t"))
    j = low.join(tops, keys, "left").join(corrections.select(*keys, F.col("sku").alias("corrected_sku")), keys, "left")
    cands = F.coalesce(F.transform("__t", lambda t: t["sku"]), F.array().cast("array<string>"))
    return j.select(*keys, F.col("candidate_sku").alias("proposed_sku"), "confidence", cands.alias("candidates"),
                    "corrected_sku",
                    F.coalesce(F.col("candidate_sku") == F.col("corrected_sku"), F.lit(False)).alias("accepted"))


def sender_domain(sender: Column) -> Column:
    """Text after the last '@', trailing '>' removed, lower-cased."""
    return F.lower(F.regexp_replace(F.substring_index(sender, "@", -1), ">+$", ""))


def match_accounts(mails: DataFrame, accounts: DataFrame) -> DataFrame:
    """The CRM account of each mail: by quoted customer number, else by a unique active sender domain."""
    by_ext = accounts.select(F.col("external_id").alias("__ext"), F.col("account_id").alias("__a1"))
    domains = (accounts.where(F.col("active") & F.col("email_domain").isNotNull())
               .groupBy(F.lower("email_domain").alias("__dom"))
               .agg(F.count(F.lit(1)).alias("__n"), F.min("account_id").alias("__a2"),
                    F.min("external_id").alias("__e2"))
               .where(F.col("__n") == 1))
    m = mails.select("mail_id", F.trim("account_ref").alias("__ref"), sender_domain(F.col("sender")).alias("__d"))
    j = (m.join(by_ext, F.col("__ref") == F.col("__ext"), "left")
         .join(domains, F.col("__d") == F.col("__dom"), "left"))
    ext_hit = F.col("__a1").isNotNull()
    dom_hit = F.col("__a2").isNotNull()
    return j.select(
        "mail_id", F.when(ext_hit, F.col("__a1")).when(dom_hit, F.col("__a2")).alias("account_id"),
        F.when(ext_hit, F.col("__ext")).when(dom_hit, F.col("__e2")).alias("external_id"),
        F.when(ext_hit, F.lit("external_id")).when(dom_hit, F.lit("domain")).alias("method"))


def alias_table(catalog: DataFrame) -> dict[str, str]:
    """Alias -> category (the smallest category name when an alias is listed under several)."""
    rows = _bounded(catalog.select(F.explode("aliases").alias("alias"), "category")
                    .where(F.length("alias") > 0).groupBy("alias").agg(F.min("category").alias("category")),
                    "alias table")
    return {r["alias"]: r["category"] for r in rows}


def apply_synonyms(lines: DataFrame, catalog: DataFrame, text_col: str = "original") -> DataFrame:
    """Lines with at least one whole-word alias, and the line with each alias replaced by its category.

    One left-to-right scan per line: at each position the longest alias that
    occurs there (case-insensitive, not inside a letter/digit run) is
    replaced and the scan resumes after it.  The alias table is broadcast.
    """
    table = alias_table(catalog)
    bc = lines.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf(StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        import regex

        tbl = bc.value
        if not tbl:
            return pd.Series([None] * len(texts))
        lower = {}
        for a, c in tbl.items():
            lower.setdefault(a.lower(), c)
        alts = "|".join(regex.escape(a) for a in sorted(tbl, key=lambda a: (-len(a), a)))
        pat = regex.compile(rf"(?<![\p{{L}}\p{{Nd}}])(?:{alts})(?![\p{{L}}\p{{Nd}}])", regex.IGNORECASE)
        out = []
        for t in texts:
            if not isinstance(t, str):
                out.append(None)
                continue
            hits = [0]

            def repl(m):
                hits[0] += 1
                return lower.get(m.group(0).lower(), m.group(0))

            res = pat.sub(repl, t)
            out.append(res if hits[0] else None)
        return pd.Series(out)

    return lines.withColumn("normalized", normalize(F.col(text_col))).where(F.col("normalized").isNotNull())


# ---- candidate generation -----------------------------------------------------------------------

#: Catalog entries that are scored at once, queries that one task scores against them, and queries in one score matrix.
BLOCK_SKUS, PART_QUERIES, TILE_QUERIES = 20_000, 50_000, 512
RECALL_SCHEMA = "query string, recall string, sku string, score double"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def term_weights(catalog: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """(sku, text, weights): name and aliases of each entry and the BM25 weight of each of their terms."""
    entries = catalog.select("sku", F.concat_ws(" ", "sku_name", "aliases").alias("text")).distinct()
    entries = entries.withColumn("terms", _terms(F.col("text"))).withColumn("length", F.size("terms"))
    n, mean = entries.agg(F.count("*"), F.avg("length")).first()
    counted = entries.select("sku", "text", "length", F.explode_outer("terms").alias("term")).groupBy(
        "sku", "text", "length", "term").agg(F.count("*").alias("tf"))
    documents = counted.where("term is not null").groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("length") / F.lit(mean or 1.0)))
    weight = F.when(F.col("df").isNotNull(), F.struct("term", (idf * norm).alias("weight")))
    return counted.join(documents, "term", "left").groupBy("sku", "text").agg(F.collect_list(weight).alias("weights"))


def _pack_block(entries: pd.DataFrame) -> pd.DataFrame:
    """One block of the catalog, ready to be searched: skus, places and weights of each term, vectors."""
    entries = entries.sort_values("sku", na_position="first", kind="stable")
    places: dict[str, list] = {}
    for i, terms in enumerate(entries["weights"]):
        for term in terms:
            places.setdefault(term["term"], []).append((i, term["weight"]))
    weights = {t: (np.array([i for i, _ in x]), np.array([w for _, w in x])) for t, x in places.items()}
    packed = pickle.dumps((entries["sku"].to_numpy(), weights, np.stack(list(vectorize(entries["text"])))))
    return pd.DataFrame({"block": entries["block"].iloc[:1], "packed": [packed]})


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest positive scores, the first of equal ones."""
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.argsort(-scores[found], kind="stable")][:k]


def _recall(depth: int):
    """Cogroup body: the ``depth`` best entries of one catalog block for each query, by terms and by vectors."""
    def run(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "recall": [], "sku": [], "score": []}, dtype=object)]
        if not len(queries) or not len(blocks):
            return found[0]
        skus, weights, vectors = pickle.loads(blocks["packed"].iloc[0])
        vectors = vectors.astype(np.float64)
        for first in range(0, len(queries), TILE_QUERIES):
            part = queries.iloc[first:first + TILE_QUERIES]
            lexical = np.zeros((len(part), len(skus)))
            for row, terms in enumerate(part["terms"]):
                for places, weight in (weights[t] for t in terms if t in weights):
                    lexical[row, places] += weight
            # rounded, so that equal vectors tie wherever they stand in the matrix
            cosine = np.round(np.stack(list(vectorize(part["query"]))).astype(np.float64) @ vectors.T, 9)
            for name, scores in (("lexical", lexical), ("vector", cosine)):
                best = [_best(row, depth) for row in scores]
                row, place = np.repeat(np.arange(len(best)), [len(x) for x in best]), np.concatenate(best)
                found.append(pd.DataFrame({"query": part["query"].to_numpy()[row], "recall": name, "sku": skus[place], "score": scores[row, place]}))
        return pd.concat(found[1:])

    return run


def generate_candidates(items: DataFrame, catalog: DataFrame, k: int = 10, depth: int = 50,
                        rrf_k: int = 60) -> DataFrame:
    """Top-``k`` active catalog entries per item, fusing BM25 and hashed-vector recall by reciprocal rank.

    The query is ``normalized_name``, or ``raw_mention`` when that is empty;
    each distinct query is searched once.  The catalog may have any size: tasks
    pack it into blocks of about ``BLOCK_SKUS`` entries, and each block meets each
    part of the queries in a task of its own.  There it leaves at most ``depth``
    entries per query and recall method; the final ranks are taken over all blocks.
    """
    spark = items.sparkSession
    query = F.when(F.length(F.trim("normalized_name")) > 0, F.col("normalized_name")).otherwise(F.col("raw_mention"))
    lines = stage(items.select(F.col("mail_id").cast("long"), F.col("line_index").cast("int"), query.alias("query")), "lines")
    queries = stage(lines.select("query").where("query is not null").distinct().withColumn(
        "terms", F.array_sort(F.array_distinct(_terms(F.col("query"))))), "queries")
    entries = stage(term_weights(catalog.where("active")), "catalog_terms")
    blocks = max(1, -(-entries.count() // BLOCK_SKUS))
    parts = max(spark.sparkContext.defaultParallelism // blocks, -(-queries.count() // PART_QUERIES), 1)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = stage(entries.withColumn("block", F.pmod(F.xxhash64("sku"), F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(_pack_block, "block int, packed binary"), "catalog_blocks")
    asked = queries.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int")).withColumn("block", numbers(blocks))
    # a given number of tasks, as small ones would otherwise be joined into one
    deal = lambda df: df.repartition(2 * blocks * parts, "block", "part").groupBy("block", "part")
    searched = deal(asked).cogroup(deal(packed.withColumn("part", numbers(parts))))
    recalled = stage(searched.applyInPandas(_recall(depth), RECALL_SCHEMA), "recall")
    place = F.row_number().over(Window.partitionBy("query", "recall").orderBy(F.desc("score"), "sku"))
    found = recalled.withColumn("place", place).where(F.col("place") <= depth)
    fused = found.groupBy("query", "sku").agg(
        F.min(F.when(F.col("recall") == "lexical", F.col("place"))).alias("lexical_rank"),
        F.min(F.when(F.col("recall") == "vector", F.col("place"))).alias("vector_rank"),
        F.sum(1 / (rrf_k + F.col("place"))).alias("rrf_score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("rrf_score"), "sku"))
    best = fused.withColumn("rank", rank).where(F.col("rank") <= k)
    return lines.join(best, "query").select("mail_id", "line_index", "rank", "sku", "lexical_rank", "vector_rank", "rrf_score")


# ---- metrics -------------------------------------------------------------------------------------


def extraction_metrics(predicted: DataFrame, golden: DataFrame) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of predicted (mail, line, sku) triples against the golden set."""
    p = predicted.select("mail_id", "line_no", F.col("candidate_sku").alias("sku")).where(F.col("sku").isNotNull())
    g = golden.select("mail_id", "line_no", "sku")
    tp = p.join(g.distinct(), ["mail_id", "line_no", "sku"], "left_semi")
    zero = F.lit(0).cast("long")
    u = (p.select(F.lit(1).cast("long").alias("pred"), zero.alias("gold"), zero.alias("tp"))
         .unionByName(g.select(zero.alias("pred"), F.lit(1).cast("long").alias("gold"), zero.alias("tp")))
         .unionByName(tp.select(zero.alias("pred"), zero.alias("gold"), F.lit(1).cast("long").alias("tp"))))
    s = u.agg(F.coalesce(F.sum("pred"), zero).alias("pred"), F.coalesce(F.sum("gold"), zero).alias("gold"),
              F.coalesce(F.sum("tp"), zero).alias("tp"))
    prec = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred"))
    rec = F.when(F.col("gold") > 0, F.col("tp") / F.col("gold"))
    out = s.select("tp", (F.col("pred") - F.col("tp")).alias("fp"), (F.col("gold") - F.col("tp")).alias("fn"),
                   prec.cast("double").alias("precision"), rec.cast("double").alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1.cast("double"))


HISTOGRAM_EDGES = [0.2, 0.4, 0.6, 0.8]


def confidence_bucket(c: Column) -> Column:
    """Index of the histogram bucket [0,.2), [.2,.4), [.4,.6), [.6,.8), [.8,1]."""
    b = F.lit(len(HISTOGRAM_EDGES))
    for i, edge in reversed(list(enumerate(HISTOGRAM_EDGES))):
        b = F.when(c < edge, F.lit(i)).otherwise(b)
    return b


def intake_metrics(mails: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per ISO week (Monday, UTC): mails, labeled mails, decisions, a confidence histogram and mean."""
    week = F.to_date(F.date_trunc("week", "received_at"))
    m = mails.select("mail_id", week.alias("week_start"), F.col("labeled_lines").isNotNull().alias("__lab"))
    per_week = m.groupBy("week_start").agg(F.count(F.lit(1)).alias("mails"), F.count_if("__lab").alias("labeled_mails"))
    d = decisions.join(m.select("mail_id", "week_start"), "mail_id")
    bucket = confidence_bucket(F.col("confidence"))
    dec = d.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("decisions"),
        *[F.count_if(bucket == i).alias(f"__b{i}") for i in range(len(HISTOGRAM_EDGES) + 1)],
        F.avg("confidence").alias("mean_confidence"))
    j = per_week.join(dec, "week_start", "left")
    hist = F.array(*[F.coalesce(F.col(f"__b{i}"), F.lit(0)).cast("long") for i in range(len(HISTOGRAM_EDGES) + 1)])
    return j.select("week_start", "mails", "labeled_mails", F.coalesce(F.col("decisions"), F.lit(0)).alias("decisions"),
                    hist.alias("histogram"), "mean_confidence")


def intake_turnaround(mails: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ISO week of receipt: mails, model tokens and cost, and the turnaround that half and 95 % of the mails keep.

    ``runs`` is the log of the intake: mail_id, tokens, seconds and cost of each mail.  Both percentiles are
    turnarounds that occur.
    """
    week = F.to_date(F.date_trunc("week", "received_at"))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY seconds)").cast("long")
    return mails.select("mail_id", week.alias("week_start")).join(runs, "mail_id", "left").groupBy("week_start").agg(
        F.count(F.lit(1)).alias("mails"), F.sum("tokens").cast("long").alias("tokens"), F.sum("cost").cast("decimal(18,6)").alias("cost"),
        share(0.5).alias("median_seconds"), share(0.95).alias("p95_seconds"))
