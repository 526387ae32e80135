"""tarn: lakehouse data-engineering jobs on Spark.

Composable DataFrame and Structured Streaming operators that land spreadsheet
pulls and change logs, decode, validate, window and de-duplicate event
streams, maintain incremental tables and daily snapshots, size and compact
lake files, reconcile migrations, enforce quality, retention and privacy
policy, and turn tender e-mails and document collections into catalog-matched
quotes and retrieval indexes.

Sub-packages:

* ``tarn.sources``   readers and writers (tables, sheets, files, topics, CDC, JDBC)
* ``tarn.functions`` Column-level helpers (text, sizes, hashing, scoring)
* ``tarn.operators`` DataFrame -> DataFrame operators, batch form
* ``tarn.streaming`` Structured Streaming forms: watermarks, state, sinks
* ``tarn.plans``     end-to-end jobs of the form ``job(spark, root) -> DataFrame``
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]
