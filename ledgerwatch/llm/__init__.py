"""Preparing text corpora for language-model training: quality filtering,
deduplication, decontamination, tokenizing, packing, sharding and archives."""
