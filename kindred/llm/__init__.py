"""Preparation of language-model training data: deduplication, scans, sharding, tokens and packing.

Every operator takes and returns DataFrames (or works on a text column) and has a ``run_*`` form
that applies it to a whole table of the exported data.  Nothing outside this subpackage needs it.
"""
