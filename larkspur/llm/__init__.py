"""Preparing text corpora for training language models.

Each module holds one operator as functions of DataFrames, and a
``run_<job>(spark, tables_dir)`` function that applies it to the tables of a
folder (``documents``, ``embeddings``, ``pages``, ``benchmark``,
``conversations``).  Nothing else in the library imports this package.
"""
