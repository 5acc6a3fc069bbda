"""Prepare text corpora for language-model training: filter, deduplicate, mix, shard and pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and ignore columns they do not
reference. Nothing else in the library depends on this subpackage. See its ``README.md`` for usage.
"""
