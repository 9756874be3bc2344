"""Predefined jobs over the e-commerce tables.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; all other parameters are keyword arguments with
defaults. Jobs named ``stream_*`` run a streaming query over the stored tables to completion and return its output.
Jobs that write data accept an ``output`` directory, which defaults to a new directory in shared storage.
A failed streaming job resumes when it is rerun with the same ``output``.

``disorder_ms`` replays the input in arrival order and reports rows that are out of order by more than that as late.
For jobs that support a live source, ``until`` sets the stop condition: "idle", "end" (which also closes all windows)
or "stopped".

Each module has a companion ``*_sql`` module with equivalent DuckDB queries that the tests use as a reference.
"""
