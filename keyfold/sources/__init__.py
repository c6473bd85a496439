"""Readers: lines to records, gzip tar archives, extracted JSON-lines files."""
