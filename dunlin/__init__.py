"""dunlin: batch and streaming analytics jobs written with Spark DataFrames.

The package is split by role:

* ``sources``   readers that turn raw tables, text files and message streams into typed DataFrames;
* ``functions`` column expressions (tokenising, hashing, URL hosts) reused by several jobs;
* ``operators`` DataFrame-to-DataFrame building blocks (log parsing, top-k, graph search, batching);
* ``sinks``     writers: day-partitioned tables, delimited text, keyed (upsert) tables;
* ``plans``     the jobs a user runs, each a function of ``(spark, table_dir)``;
* ``streaming`` Structured Streaming jobs over the click stream.
"""

__version__ = "0.1.0"
