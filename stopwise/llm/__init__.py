"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Documents have ``doc_id`` and ``text`` columns. Operators read only their documented columns. Those that return a
per-document report ignore all other columns, and those that return documents pass them through regardless of name.
Empty input produces an empty result.
"""
