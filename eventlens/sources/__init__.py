"""Sources: text lines, literal rows, landing folders, topics and the ingest parsers."""
