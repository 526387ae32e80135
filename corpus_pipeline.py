"""From raw documents to a training mix: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import mixing, near_text, phrases, private, toxicity
from tarn.llm.store import checkpoint
from tarn.session import work_path
from tarn.sources.tables import load

SURROGATE_KEY = "corpus"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as ``doc_id`` and the id as ``__id``, so that rows that share an id are judged one by one."""
    return docs.withColumn("__id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())


def _own_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumn("doc_id", F.col("__id")).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds likelier toxic than not are left out; null and empty texts are scored like any other."""
    model = toxicity.fit(docs, load(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays.  Null and empty texts are no duplicates."""
    rows = _numbered(docs)
    groups = near_text.near_duplicates(rows).select("doc_id", "component_id").join(rows.select("doc_id", "__id"), "doc_id")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("__id").isNull(), "__id", "doc_id")).alias("first"))
    return _own_ids(rows.join(checkpoint(first.select("first.doc_id")), "doc_id", "left_semi"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark are left out.  Null and empty texts hold none."""
    rows = _numbered(docs)
    leaked = phrases.contamination(rows, load(spark, sf_dir, "benchmark")).where("contaminated")
    return _own_ids(rows.join(checkpoint(leaked.select("doc_id")), "doc_id", "left_anti"), docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by surrogates; ``n_chars`` follows the text, and null stays null."""
    replaced = private.pseudonymize(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the words that the training mix takes from each; null and empty texts give none."""
    rows = _numbered(docs)
    return _own_ids(rows.join(mixing.mix_sources(rows), "doc_id"), [*docs.columns, "size", "source_size", "target", "taken"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again, so no stage repeats an earlier one."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
