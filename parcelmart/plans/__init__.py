"""Marts, reports and evaluation jobs over the warehouse tables.

Every job is a function ``job(spark, tables_root, **parameters) -> DataFrame``;
the DataFrame-level logic beneath it takes DataFrames so it can be reused on any
source.
"""
