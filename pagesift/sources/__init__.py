"""Readers, writers and table storage. All file I/O is confined to this package."""
