"""streaming of parley."""
