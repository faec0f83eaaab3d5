"""End-to-end jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the input tables as ``<name>.parquet``.  Jobs whose
results other jobs and teams consume (cleaned exports, enriched and scored
comments, weekly ratios, the remapped corpus, models) write their tables
below the session's checkpoint folder (see ``emopulse.runtime``) and return a
DataFrame that reads the written table back.
"""
