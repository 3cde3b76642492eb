"""lakeloom: declarative bronze/silver/gold lakehouse runs on Spark.

A run spec names source files, how each is extracted into a raw *bronze*
table, refined into a typed *silver* table and summarised into *gold*
tables with Spark SQL, plus the data-quality checks that gate each layer.
Every step is also a plain ``DataFrame -> DataFrame`` function, so it can
be used without a spec.

Subpackages:

* ``lakeloom.sources``   -- file scans (TSV, CSV, JSON) and the versioned lake store
* ``lakeloom.functions`` -- column expressions: lenient casts, medians, buckets
* ``lakeloom.operators`` -- extraction, refinement, quality checks, incremental merges
* ``lakeloom.plans``     -- run specs, the layer runner, run records and gold marts
* ``lakeloom.streaming`` -- restartable streaming extraction, ingest and upserts
* ``lakeloom.jobs``      -- ready-made jobs over a folder of catalog and media tables
"""

__version__ = "0.1.0"
