"""Relational operators over station data; each returns a lazy DataFrame."""
