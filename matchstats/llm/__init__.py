"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame-in, DataFrame-out interface, and
a ``run_<name>(spark, data_dir)`` function that applies it to the tables of a folder.
"""
