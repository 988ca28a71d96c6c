"""Reusable DataFrame operators: decoding, filters, windows, ranking and more."""
