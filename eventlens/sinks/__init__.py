"""Sinks: partitioned and rolling files, topics, search indexes, relational and key-value stores."""
