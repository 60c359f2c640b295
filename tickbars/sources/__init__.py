"""Readers: text lines from files or line tables, tick and bar parsers."""
