"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns a DataFrame; Spark partitions and
shuffles the rows, and numpy works on whole Arrow batches inside the tasks.
Nothing outside this subpackage imports it.
"""
