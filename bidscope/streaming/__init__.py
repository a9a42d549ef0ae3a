"""Structured Streaming forms of the jobs: the log arrives as a stream of files."""
