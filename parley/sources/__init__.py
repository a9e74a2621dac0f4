"""sources of parley."""
