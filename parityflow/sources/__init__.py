"""Readers and writers: the input topic, the output topics, windowed text files."""
