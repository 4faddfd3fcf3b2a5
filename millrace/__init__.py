"""millrace: text, clickstream and product-review analytics on Apache Spark.

The package is a set of plain functions over Spark DataFrames:

* ``millrace.functions``: column expressions (tokenizers, log times, report
  formatting).
* ``millrace.operators``: DataFrame-to-DataFrame operators (counting,
  ranking, pairs, graphs).
* ``millrace.sources``: readers, typed ingest and writers.
* ``millrace.plans``: end-to-end jobs, each ``job(spark, tables_folder)``.
* ``millrace.streaming``: Structured Streaming forms of the jobs.
* ``millrace.llm``: optional operators for training corpora.
"""

__version__ = "0.1.0"
