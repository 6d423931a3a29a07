"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder.  Work inside tasks runs on Arrow batches and numpy arrays.
"""
