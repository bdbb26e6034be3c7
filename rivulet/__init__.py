"""rivulet: message-stream, clustering and graph analytics on Spark.

The package is a set of plain functions from DataFrame to DataFrame (or to a
standard MLlib model). The same transforms serve batch tables and Structured
Streaming queries. Nothing here collects more than a fitted model or a
handful of scalars to the driver.

Layout:

- ``sources``: table and topic readers, topic writers, replay-safe sinks.
- ``functions``: column-level helpers (UTF-8 repair, tokenising, hashing,
  distributed ranking and prefix scans, vector arithmetic).
- ``operators``: batch operators (word counts, topic audits, consumer
  positions, stored counters, clustering, edge classification, embeddings).
- ``streaming``: Structured Streaming pipelines built from the operators.
- ``plans``: end-to-end jobs and the submit-able word-count application.
"""

__version__ = "0.1.0"
