"""Whole analyses over a match results table.

Each module holds DataFrame-level functions (input: delivered match rows) and
``run_<name>(spark, data_dir)`` functions that read ``match_results`` from a data
folder and return the result DataFrame without collecting it. Where a result can
be stated in SQL, the SQL sits beside the code as a ``*_SQL`` constant; it names
the table ``match_results`` and is written for DuckDB, as an independent check.
"""
