"""Ranked user and item-to-item recommendations, and reports that evaluate their quality."""
