"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
follows the input conventions in ``corpus.py``. Nothing else in the library depends on this package.
"""
