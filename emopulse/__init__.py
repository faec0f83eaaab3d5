"""emopulse: emotion tracking over large news-comment collections, on Spark.

The package is a set of DataFrame -> DataFrame operators:

* ``sources``   - declared-schema readers for the raw exports, the labelled corpus
                  and the classifier head (a weight table).
* ``functions`` - Column expressions: null tokens, strict timestamps, article ids,
                  Hangul keyword tokens, label remapping, head scoring.
* ``operators`` - cleaning, enrichment, keywords, corpus profiling, scoring,
                  weekly emotion series, anomaly detection, evaluation, training.
* ``streaming`` - Structured Streaming and incremental-merge versions of the
                  ingest, scoring, keyword and weekly-count jobs.
* ``plans``     - end-to-end jobs of ``(spark, base_dir)`` that read the tables
                  under ``base_dir`` and return a DataFrame.
"""

__version__ = "0.1.0"
