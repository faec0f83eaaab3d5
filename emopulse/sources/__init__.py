"""Readers for the raw exports, the labelled corpus and the classifier head."""
