"""Readers and writers for report tables, raw CSV lines, zip archives and stage files."""
