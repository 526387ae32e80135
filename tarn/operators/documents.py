"""Tender documents: mails to plain text, prompts, line-item extraction and contract checks."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarn.functions.text import tokens
from tarn.operators.common import spread

PROMPT_TEMPLATE = "Extract every requested product as JSON items.\n\nDocument:\n{document}"
PROMPT_TOKENS = 2000

# Unit spellings in customer mails and the catalog unit each stands for.
UNIT_SPELLINGS = {
    "pcs": "pcs", "pc": "pcs", "pieces": "pcs", "piece": "pcs", "pièces": "pcs", "stk": "pcs", "stück": "pcs",
    "st": "pcs", "x": "pcs", "m": "m", "lfm": "m", "meter": "m", "metres": "m", "kg": "kg", "box": "box",
    "boxes": "box", "ve": "box", "karton": "box", "carton": "box", "doos": "box", "mtr": "m",
}
# HTML entities decoded in mail bodies (``&amp;`` last, so that ``&amp;lt;`` stays ``&lt;``).
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def html_to_text(html: Column) -> Column:
    """Plain text of an HTML body: line breaks for <br>, </p>, </tr>; a space for </td>; other tags dropped."""
    t = F.regexp_replace(html, r"(?i)<br\s*/?>|</p\s*>|</tr\s*>", "\n")
    t = F.regexp_replace(t, r"(?i)</td\s*>", " ")
    t = F.regexp_replace(t, r"<[^>]*>", "")
    for entity, char in HTML_ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    return t


def parse_mails(mails: DataFrame, parsers: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """One plain-text document per mail: body (text, else HTML made plain, else ''), then text attachments.

    Attachments whose MIME type starts with ``text/`` are appended in list
    order after a blank line, decoded as UTF-8.  Other attachments go to an
    injected parser for their MIME type prefix when one is given (in a
    vectorized UDF); otherwise they are counted in ``unparsed_attachments``.
    """
    body = F.coalesce(F.col("body_text"), html_to_text(F.col("body_html")), F.lit(""))
    is_text = lambda a: F.coalesce(a["mime_type"].startswith("text/"), F.lit(False))
    texts = F.transform(F.filter("attachments", is_text), lambda a: F.decode(a["content"], "UTF-8"))
    out = mails.select("mail_id", body.alias("__body"), texts.alias("__texts"), "attachments")
    others = F.filter("attachments", lambda a: ~is_text(a))
    if parsers:
        prefixes = list(parsers)

        @F.pandas_udf(StringType())
        def parse_other(mime: pd.Series, content: pd.Series) -> pd.Series:
            res = []
            for m, c in zip(mime, content):
                fn = next((parsers[p] for p in prefixes if isinstance(m, str) and m.startswith(p)), None)
                res.append(fn(bytes(c)) if fn is not None and c is not None else None)
            return pd.Series(res)

        ex = out.select("mail_id", F.posexplode(others).alias("__i", "__a")).select(
            "mail_id", "__i", parse_other(F.col("__a.mime_type"), F.col("__a.content")).alias("__t"))
        per = ex.groupBy("mail_id").agg(
            F.sort_array(F.collect_list(F.when(F.col("__t").isNotNull(), F.struct("__i", "__t")))).alias("__p"),
            F.count_if(F.col("__t").isNull()).alias("__unparsed"))
        out = out.join(per, "mail_id", "left")
        extra = F.coalesce(F.transform("__p", lambda s: s["__t"]), F.array().cast("array<string>"))
        unparsed = F.coalesce(F.col("__unparsed"), F.lit(0))
    else:
        extra = F.array().cast("array<string>")
        unparsed = F.size(others)
    parts = F.concat(F.col("__texts"), extra)
    text = F.concat(F.col("__body"), F.array_join(F.transform(parts, lambda p: F.concat(F.lit("\n\n"), p)), ""))
    return out.select("mail_id", text.alias("text"), unparsed.cast("int").alias("unparsed_attachments"))


def render_prompts(docs: DataFrame, template: str = PROMPT_TEMPLATE, max_tokens: int = PROMPT_TOKENS,
                   text_col: str = "text") -> DataFrame:
    """The template with ``{document}`` replaced by the document's first ``max_tokens`` tokens."""
    t = docs.withColumn("__tok", tokens(F.col(text_col)))
    kept = F.slice("__tok", 1, max_tokens)
    prompt = F.replace(F.lit(template), F.lit("{document}"), F.array_join(kept, " "))
    return t.select("mail_id", prompt.alias("prompt"), F.size(kept).cast("int").alias("tokens"),
                    (F.size("__tok") > max_tokens).alias("truncated"))


# Line-item layouts of tender mails, tried in order; groups are qty, unit and name.
NUMBER = r"([0-9]+(?:[.,][0-9]+)?)"
UNIT = r"([A-Za-zÀ-ÿ]+)\.?"
LAYOUTS = [
    ("table", rf"^\s*[0-9]+\s*\|\s*{NUMBER}\s*\|\s*{UNIT}\s*\|\s*(.+?)\s*$", (1, 2, 3)),
    ("csv", rf"^\s*[0-9]+;{NUMBER};{UNIT};(.+?)\s*$", (1, 2, 3)),
    ("dash", rf"^\s*-\s+{NUMBER}\s+{UNIT}\s+(.+?)\s*$", (1, 2, 3)),
    ("times", rf"^\s*{NUMBER}\s*x\s+(.+?)\s*$", (1, None, 2)),
    ("position", rf"^\s*Pos\.?\s*[0-9]+:\s*(.+?)\s+-\s+{NUMBER}\s*{UNIT}\s*$", (2, 3, 1)),
    ("qty", rf"^\s*(.+?)\s+qty\s+{NUMBER}\s*{UNIT}\s*$", (2, 3, 1)),
]
ROW_NUMBER = r"^\s*[0-9]+\s+"
STANDARD = r"(?i)\b((?:EN|ISO|DIN)\s?[0-9]{2,5})\b"


def normalize_unit(unit: Column) -> Column:
    """Catalog unit for a customer spelling (case-insensitive); unknown spellings stay as written."""
    m = F.create_map(*[x for k, v in UNIT_SPELLINGS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.lower(unit)), unit)


def extract_items(docs: DataFrame, text_col: str = "text",
                  model: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Line items per document: raw mention, normalized name, qty, unit, packaging, standards, price, span.

    The default extractor matches each line against the known layouts with
    JVM regular expressions; an injected model (pandas frame of mail_id/text
    -> items frame) replaces it.  Absent optional fields are NULL.
    """
    if model is not None:
        schema = ("mail_id long, line_index int, raw_mention string, normalized_name string, qty double, "
                  "unit string, packaging string, standards array<string>, price double, context_span string")
        return docs.select("mail_id", text_col).mapInPandas(lambda it: (model(p) for p in it), schema)
    lines = spread(docs.select("mail_id", F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"))
                               .alias("line_index", "raw")))
    # rows of a table in the mail's HTML may begin with their number
    rest = F.regexp_replace("raw", ROW_NUMBER, "")
    lines = lines.withColumn("line", F.when(rest.rlike("|".join(f"(?:{pattern})" for _, pattern, _ in LAYOUTS)), rest).otherwise(F.col("raw")))
    qty = name = unit = layout = None
    for lname, pattern, (gq, gu, gn) in reversed(LAYOUTS):
        hit = F.col("line").rlike(pattern)
        q = F.regexp_extract("line", pattern, gq)
        u = F.regexp_extract("line", pattern, gu) if gu else F.lit("pcs")
        n = F.regexp_extract("line", pattern, gn)
        qty = F.when(hit, q).otherwise(qty) if qty is not None else F.when(hit, q)
        unit = F.when(hit, u).otherwise(unit) if unit is not None else F.when(hit, u)
        name = F.when(hit, n).otherwise(name) if name is not None else F.when(hit, n)
        layout = F.when(hit, F.lit(lname)).otherwise(layout) if layout is not None else F.when(hit, F.lit(lname))
    items = lines.select("mail_id", F.col("line_index").cast("int"), F.trim("raw").alias("raw_mention"),
                         name.alias("__name"), qty.alias("__qty"), unit.alias("__unit"), layout.alias("layout"))
    items = items.where(F.col("layout").isNotNull())
    return items.select(
        "mail_id", "line_index", "raw_mention",
        F.trim(F.col("__name")).alias("normalized_name"),
        F.replace(F.col("__qty"), F.lit(","), F.lit(".")).try_cast("double").alias("qty"),
        normalize_unit(F.col("__unit")).alias("unit"),
        F.when(normalize_unit(F.col("__unit")) == "box", F.col("__unit")).alias("packaging"),
        F.transform(F.regexp_extract_all("__name", F.lit(STANDARD), 1), F.upper).alias("standards"),
        F.lit(None).cast("double").alias("price"),
        F.concat(F.lit("line "), F.col("line_index").cast("string")).alias("context_span"),
    )


ITEM_FIELDS = ["raw_mention", "normalized_name", "unit", "context_span"]


def validate_extraction(records: DataFrame, items_col: str = "items") -> DataFrame:
    """Errors of each extraction record against the contract, in item then check order.

    A record needs at least one item (``no_items``); each item needs the text
    fields and a quantity (``missing_<field>`` / ``missing_qty``), a quantity
    of at least 0 (``negative_qty``) and a NULL or non-negative price
    (``negative_price``).  Item errors carry ``@<index>``.
    """
    def item_errors(it, i):
        checks = [(it[f].isNull(), F.lit(f"missing_{f}")) for f in ITEM_FIELDS]
        checks += [(it["qty"].isNull(), F.lit("missing_qty")),
                   (F.coalesce(it["qty"] < 0, F.lit(False)), F.lit("negative_qty")),
                   (F.coalesce(it["price"] < 0, F.lit(False)), F.lit("negative_price"))]
        errs = F.array(*[F.when(c, F.concat(code, F.lit("@"), i.cast("string"))) for c, code in checks])
        return F.filter(errs, lambda e: e.isNotNull())

    items = F.col(items_col)
    per_item = F.coalesce(F.flatten(F.transform(items, item_errors)), F.array().cast("array<string>"))
    empty = F.coalesce(F.size(items), F.lit(0)) <= 0
    errors = F.when(empty, F.concat(F.array(F.lit("no_items")), per_item)).otherwise(per_item)
    return records.select("mail_id", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))
