"""eventlens: windowed event analytics on Spark DataFrames and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame, built on Spark SQL
expressions so that Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregation. Jobs in :mod:`eventlens.plans` read the raw feeds,
compose the operators and return (or write) their results.
"""

__version__ = "0.1.0"
