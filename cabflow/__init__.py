"""cabflow: taxi and for-hire trip analytics on Apache Spark.

The package turns monthly trip files into typed, deduplicated tables, a star
schema of trips and zones, and reports on revenue, fares, travel times and
tipping.  Every step is a DataFrame transformation that Catalyst plans, so the
same code runs on a laptop and on a cluster.

Layout:

* ``cabflow.sources``   -- reading raw tables, CSV lines, landing, warehouse tables, JDBC
* ``cabflow.functions`` -- column expressions (safe casts, trip keys, payment labels, durations)
* ``cabflow.operators`` -- reusable, schema-agnostic DataFrame operators
* ``cabflow.plans``     -- the models and reports built from those operators
* ``cabflow.streaming`` -- Structured Streaming versions of ingest, dedup and windowed counts
* ``cabflow.jobs``      -- one ``(spark, data_root)`` entry point per query
"""

__version__ = "0.1.0"
