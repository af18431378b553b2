"""Operators for preparing text corpora: tokens, languages, duplicates, secrets, shards, batches."""
