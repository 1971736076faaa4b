"""Readers, line parsers and table writers."""
