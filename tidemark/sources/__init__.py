"""Readers: stored tables, text and delimited files, message topics and user sources."""
