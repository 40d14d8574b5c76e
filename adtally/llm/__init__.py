"""Prepare text corpora for language model training: filtering, deduplication, redaction and sequence packing."""
