"""The stages keep clean documents, and the jobs over whole tables give one row per input row."""

import corpus_pipeline
from tarn.llm import queries


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small)
        assert kept.columns == docs.columns and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        assert 0.6 * before < kept.count() <= before, name
    mixed = corpus_pipeline.run(spark, small)
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == {(r["doc_id"], r["text"]) for r in kept.collect()}


def test_rows_that_share_an_id_are_judged_one_by_one(spark, small):
    passage = next(r["text"] for r in spark.read.parquet(f"{small}/benchmark.parquet").collect() if len((r["text"] or "").split()) > 20)
    # made up for the test: three different texts, a copy and a leaked passage, all under one id
    texts = ["a quiet river runs past the old mill at dawn", "seven engineers compare notes on bridges and tunnels", "a quiet river runs past the old mill at dawn", passage, "bread rises slowly in a cold kitchen over night"]
    docs = spark.createDataFrame([(7, t, "en", "s", len(t)) for t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, small)
    assert sorted(r["text"] for r in docs.collect()) == sorted([texts[0], texts[1], texts[4]])


def test_stages_take_odd_rows(spark, small):
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "a b", "en", "s", 3), (None, "a b", "en", "s", 3), (2, "", None, "s", 0), (2, "", None, "s", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    for rows, want in ((docs, 4), (docs.where("false"), 0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, small)
        assert rows.count() == want


def test_jobs_return_every_row(spark, small):
    for table, jobs in {"documents": [queries.mixed_sources, queries.document_toxicity, queries.document_surrogates, queries.benchmark_contamination, queries.document_secrets, queries.near_duplicate_documents, queries.document_tokens, queries.documents_without_repeats],
                        "pages": [queries.page_archive], "embeddings": [queries.near_duplicate_vectors]}.items():
        n = spark.read.parquet(f"{small}/{table}.parquet").count()
        for job in jobs:
            assert job(spark, small).count() == n, job.__name__
