"""Data sources: the named tables of a folder, uploaded files and file paths."""
