"""ragloom: retrieval-augmented answering over forum answers, as Spark DataFrame jobs.

The package turns a corpus of answers into dated chunk-embedding snapshots, loads
them into a Parquet vector index, searches it exactly or by cells, and turns the
hits into prompts and multi-turn answers, in batch or with Structured Streaming.

It creates no SparkSession and does nothing at import time.
"""

__version__ = "0.1.0"
