"""Operators that prepare a text corpus for language-model training.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library depends on them.
"""
