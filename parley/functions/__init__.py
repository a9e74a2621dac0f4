"""functions of parley."""
