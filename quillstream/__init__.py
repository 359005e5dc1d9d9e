"""quillstream: clean, key, window, enrich and upsert short-message streams on Spark.

The same DataFrame functions serve batch backfills and Structured Streaming jobs:

* ``quillstream.functions`` – column-level building blocks (text cleaning, event
  JSON codec, counter parsing, UTC time helpers).
* ``quillstream.sources`` – typed readers for the line, topic and snapshot inputs.
* ``quillstream.operators`` – DataFrame-to-DataFrame operators (windows, enrichment,
  deduplication, sketches, similarity, graph ranking).
* ``quillstream.plans`` – complete batch jobs, each taking ``(spark, tables_dir)``.
* ``quillstream.streaming`` – the streaming collect and aggregate jobs and their sinks.
"""

__version__ = "0.1.0"
