"""Web archives: WARC files and their indexes, packaged in ZIP files as in the WACZ format."""
