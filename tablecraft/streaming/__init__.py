"""Incremental jobs that process each new file once."""
