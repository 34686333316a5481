"""Readers, writers, catalog tables and shared scratch storage."""
