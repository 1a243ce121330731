"""Text preparation for language model training: filtering, deduplication, scans, sharding and packing.

Most operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``; one takes web pages and
another takes embeddings. ``queries`` applies them to a data folder. Nothing outside this subpackage depends on it.
"""
