"""The airline warehouse jobs and reports, built from the operators.

Every job has a pure form over DataFrames and a runnable form taking
``(spark, source_dir)`` that reads the operational tables from ``source_dir``.
"""
