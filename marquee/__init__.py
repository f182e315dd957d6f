"""Marketing-campaign analytics on Spark.

The package takes campaign records from CSV deliveries or a keyed record
topic, cleans and deduplicates them, models them as a star schema, checks
their quality and computes reporting marts.  Every step is a function from
DataFrame to DataFrame (or Column to Column), so Catalyst sees one plan per
job and the same code runs on a laptop or a cluster.

Layout:

* ``functions``  column expressions: parsers, code books, float widening.
* ``operators``  DataFrame transformations: cleaning, star schema, marts,
  quality checks, delivery audits, analytics, sketches, bank-contact models.
* ``sources``    reading and writing: tables, CSV, Parquet landing, catalog.
* ``plans``      multi-step jobs that store their results: the batch run,
  incremental cleaning, upserts and history.
* ``streaming``  the file-backed record topic and Structured Streaming jobs.
* ``jobs``       one function per named query, taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
