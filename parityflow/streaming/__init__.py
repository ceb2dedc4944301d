"""The streaming jobs and their file branches."""
