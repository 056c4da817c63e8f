"""Readers and writers: line tables, the manifest, archives, feature CSV."""
