"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or vectors) and
a thin job ``(spark, tables_dir) -> DataFrame`` that applies it to the table
of that name.  ``docs`` frames need an id and a text column; their names are
parameters, and every other column is ignored unless a module says otherwise.
"""
