"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, mixing, sharding, vector search and web archives."""
