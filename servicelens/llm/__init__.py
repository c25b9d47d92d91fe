"""Operators for preparing training text: archives, tokens, quality, duplicates."""
