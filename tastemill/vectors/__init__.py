"""Similarity operations on large vector tables: top-k search, threshold search and clustering."""
