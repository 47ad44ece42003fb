"""lodgeprep: Spark-native preparation of short-term rental listing feeds.

Reads the raw feeds, reconciles their schemas, merges and de-duplicates them, profiles their
quality, repairs missing and placeholder values, normalises prices, ratings, flags and months,
and publishes typed Parquet tables for Spark SQL. Everything is a plain function over
``DataFrame`` objects, so steps compose with ``DataFrame.transform``.
"""
