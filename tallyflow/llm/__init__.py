"""Operators that turn a document collection into training data.

Token files, secret scans, token counts, vector search, document scoring, URL
rules, language labels, benchmark overlap, near-duplicate joins and sequence
packing. Each module offers operators on DataFrames and a job that reads its
tables from a folder of Parquet tables.
"""
