"""Preparing text for training language models: filtering, deduplication,
decontamination, secret scanning, packing, web archives and vector search.

Every module holds one operator (a function on DataFrames or columns) and
the job that runs it over a folder of tables, ``(spark, tables_dir)``.
"""
