"""operators of parley."""
