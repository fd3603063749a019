"""Readers and writers for dump files, page XML, JSON Lines corpora and updatable tables."""
