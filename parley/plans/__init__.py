"""plans of parley."""
