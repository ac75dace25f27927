"""DataFrame transformations for parsing, catalogue processing, statistics and ranking."""
