"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own
parameters. ``queries`` applies them to a folder of tables.
"""
