"""Prepare a text corpus for training language models: filter, deduplicate and tokenise it.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Each
operator documents how it handles nulls, duplicate rows and extra columns. All of them process the
full text regardless of length, and return an empty result for empty input.

Nothing else in the library depends on this package.
"""
