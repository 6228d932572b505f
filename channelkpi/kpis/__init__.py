"""Dealer KPIs.

Each module defines ``DataFrame -> DataFrame`` transformations, followed by jobs that take
``(spark, input_dir)``, read the input tables and write the result.
"""
