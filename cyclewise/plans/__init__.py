"""Query functions of ``(spark, data_dir)`` and the end-to-end jobs."""
