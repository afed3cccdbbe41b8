"""Preparation of text corpora for language-model training.

Each module holds one operator from DataFrame to DataFrame and the ``run_*(spark, tables_dir)``
job that applies it to a whole table. Nothing else in the library imports this package.
"""
