"""DataFrame-to-DataFrame operators: windows, ranking, routing, running values, joins,
detection, patterns, lateness and user functions."""
