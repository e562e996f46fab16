"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any other
columns) or embeddings; ``jobs`` applies them to whole tables. Nothing outside this package
imports it.
"""
