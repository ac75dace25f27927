"""Readers and writers for text deliveries, typed tables, documents and published tables."""
