"""DataFrame operators: resampling, windows, splits, joins, statistics, metrics and data checks."""
