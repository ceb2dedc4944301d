"""DataFrame transforms that work on batch and streaming DataFrames alike."""
