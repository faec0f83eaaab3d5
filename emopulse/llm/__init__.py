"""Operators that prepare text for language-model training: filters, deduplication, tokens, shards and scores."""
