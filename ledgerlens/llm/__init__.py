"""Preparing text corpora: cleaning, deduplication, labelling, counting and mixing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
it needs them, ``lang`` and ``source``) and returns a DataFrame. ``queries``
applies the operators to tables in a folder.
"""
