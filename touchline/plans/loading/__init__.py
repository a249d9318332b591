"""Transform wide feeds into dimensions, matches, the metric catalog and long-format facts."""
