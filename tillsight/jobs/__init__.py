"""End-to-end jobs that read platform data, apply operators, write outputs and report metrics.

Every job is a function ``job(spark, data_dir, *, options...)`` that returns its main result as a
DataFrame, and is also a subcommand of ``python -m tillsight``. Jobs that take ``output`` write
their datasets and metrics there; see :class:`tillsight.sources.outputs.JobRun`.

Each ``<name>_sql`` module contains DuckDB reference queries for the exactly specified results of
``<name>``. The tests compare job output against these queries.
"""
