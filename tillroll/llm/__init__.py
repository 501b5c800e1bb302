"""Operators for preparing text corpora: deduplication, scoring, tokenizing, packing and vector search."""
