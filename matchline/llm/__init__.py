"""Corpus preparation for language-model training: deduplication, filtering, tokenising, packing, audits."""
