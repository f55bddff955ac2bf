"""Operators that prepare text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text`` and
any further columns). ``queries`` binds them to the tables of a folder.
"""
