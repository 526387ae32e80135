"""The corpus operators as jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import mixing, near_text, near_vectors, phrases, pieces, private, ranking, repeats, secrets, tokens, toxicity, warc
from tarn.session import work_path
from tarn.sources.tables import load

SURROGATE_KEY = "corpus"
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PIECES = "piece_bpe_32k.model"


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document so that its source meets its share of the mix."""
    return mixing.mix_sources(load(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a classifier that saw none of the held-out labels."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, load(spark, root, "labels")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return private.pseudonymize(load(spark, root, "documents").select("doc_id", "text"), SURROGATE_KEY)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every web page as its archive record gives it back; equal payloads are stored once."""
    return warc.archive_pages(load(spark, root, "pages"), work_path(spark, "warc"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many words those cover."""
    return phrases.contamination(load(spark, root, "documents"), load(spark, root, "benchmark"), length=10, slop=12)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.secrets_report(load(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents of which at least 85 % of the word shingles are the same."""
    return near_text.near_duplicates(load(spark, root, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    cut = repeats.remove_repeats(load(spark, root, "documents"), length=13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of at least 0.95."""
    return near_vectors.near_vectors(load(spark, root, "embeddings"), least=0.95)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context of TOKEN_LIMIT."""
    counted = tokens.count_tokens(load(spark, root, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.rank_documents(load(spark, root, "documents"), load(spark, root, "benchmark"), top=50)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    encoded = pieces.encode_pieces(load(spark, root, "documents").select("doc_id", "text"), model)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    encoded = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"))
    return pieces.decode_pieces(encoded, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
