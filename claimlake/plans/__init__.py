"""Job definitions, organized by domain.

Each module contains ``DataFrame -> DataFrame`` transformations that accept any DataFrame with the
required columns, streaming workers that apply them, and ``(spark, data_dir)`` jobs that run them
over a data directory. The adjacent ``sql/`` directory has each job's equivalent DuckDB query.
"""
