"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
other columns); ``queries`` applies them to a folder of tables.
"""
