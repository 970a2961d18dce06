"""Whole jobs built from the sources, functions and operators.

Each module has DataFrame-level functions (DataFrames in, DataFrame out) and ``run_*`` functions
that read a data folder holding the exported tables (``<folder>/<table>.parquet``), run the job
and return its main result.
"""
