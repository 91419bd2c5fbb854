"""Operators that prepare a text corpus for language-model training.

Every operator takes a frame of documents (``doc_id``, ``text``), reads whole
texts and returns a frame. ``jobs`` applies them to a folder of tables.
"""
