"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, documents are rows with a ``text`` column and, where a row identifier is needed,
an integer ``doc_id``. Operators that add columns overwrite input columns of the same name and preserve all
rows and all other columns. Nothing else in the library imports this package.
"""
