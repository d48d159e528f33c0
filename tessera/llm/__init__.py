"""Preparing text corpora for language-model training: filters, de-duplication,
mixing, sharding, token files, sequence packing and vector search."""
