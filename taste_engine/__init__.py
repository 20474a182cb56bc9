"""Spark-native analytics over a movie catalogue and the ratings and tags people give it.

The package is organised by role:

- ``sources``: explicit schemas, readers (Parquet and CSV) and table writers.
- ``functions``: column expressions shared by the operators (genre lists, release
  years, tag normalisation, popularity score, rating validity, UTC calendar dates).
- ``operators``: ``DataFrame -> DataFrame`` building blocks: statistics, lookups,
  user profiles, comparisons, recommendations, audience segments, data quality.
- ``plans``: runnable jobs that read a folder of tables, run the operators and
  store their results.
- ``streaming``: Structured Streaming jobs that keep results current as rating
  events arrive.
"""
