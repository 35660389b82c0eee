"""Preparing text for language-model training: filter, deduplicate, scan, mix and tokenise."""
