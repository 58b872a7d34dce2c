"""Batch jobs.

A job is a function ``(spark, data_dir, ...)`` that returns its main result. Jobs that write output
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module. The
jobs never run that SQL; the tests compare the results of the two implementations.
"""
