"""Operators for preparing large text corpora: quality, language, duplicates, contamination, archives and mixing."""
