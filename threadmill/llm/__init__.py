"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or a ``conversations`` table, and the job that
applies it to a folder of tables.  Nothing outside this package imports it.
"""
