"""Readers and writers for declared tables, CSV, text files, appends and versioned tables."""
