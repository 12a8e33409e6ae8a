"""Pipe-delimited feed files with a date in the header and a line count in the footer."""
