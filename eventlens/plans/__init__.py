"""Jobs: each reads the raw feeds from a folder, composes operators and returns its result."""
