"""quarry: batch and streaming data jobs written on the Spark DataFrame, SQL and
Structured Streaming APIs.

Subpackages
-----------
functions  column expressions: tokenizers, line parsers, decoders
sources    table loading, text/JSON readers, packed-file archives, topic I/O, sinks
operators  reusable DataFrame -> DataFrame operators (joins, ranking, sketches,
           PageRank, recommendation, wide-column cells, layout)
plans      complete jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
streaming  Structured Streaming jobs (word counts, blacklist filter, ingest, JDBC)
"""

__version__ = "0.2.0"
