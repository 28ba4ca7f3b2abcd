"""Preparation of text corpora for language-model training: scoring, de-duplication,
tokenisation, packing, vector search and sharding of very large document tables."""
