"""Structured Streaming jobs that incrementally update stored results as files arrive.

Invoices can arrive months late and must still be counted, so no job uses a watermark. State is kept
in the Parquet tables of a `Store`, so it can be queried and each micro-batch rewrites only the data
it affects.
"""
