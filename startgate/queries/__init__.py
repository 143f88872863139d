"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

A data directory holds the input tables as ``NAME.parquet``; see ``sources.inputs``. Every query depends
only on those tables. Intermediate output goes to a temporary warehouse, so use the jobs in ``plans``
and ``streaming`` to persist tables and models.

The ``sql`` directory holds plain SQL equivalents of the exact queries, used as references in the tests.
"""
