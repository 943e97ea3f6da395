"""Batch jobs.

Every job takes a session and a source (a directory of Parquet tables, or a mapping of table name
to DataFrame) and returns a DataFrame. Jobs that write also take ``output_dir`` and publish a new
version there on every run, so a rerun replaces their output and the source is never modified.

The ``sql`` directory holds a DuckDB SQL reference implementation of each exact job, used in tests.
"""
