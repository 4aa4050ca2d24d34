"""Preparing text for language-model training: filters, deduplication, mixing, tokens, archives."""
