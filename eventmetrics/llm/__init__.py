"""Operators for preparing text corpora: language, duplicates, secrets, licenses, packing, archives, search."""
