"""Building blocks for streaming jobs that consume files as they arrive."""
