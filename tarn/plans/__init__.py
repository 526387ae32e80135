"""End-to-end jobs.  Each job is ``job(spark, root) -> DataFrame`` and reads its tables below ``root``."""
