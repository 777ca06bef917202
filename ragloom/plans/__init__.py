"""Jobs: whole queries from stored tables to result DataFrames.

Each public job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and
returns a lazy DataFrame, except where the job's purpose is to write (snapshots,
index loads), in which case it writes below the session's checkpoint folder and
returns the re-read result. Expected-result SQL constants beside the jobs state what
each computes, over views named after the tables, for DuckDB.
"""
