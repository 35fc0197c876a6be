"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents (``doc_id``, ``text``
and any further columns); ``queries`` runs them over a folder of tables.
"""
