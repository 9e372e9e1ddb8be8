"""Readers and writers: landed tables, curated seeds, scratch locations."""
