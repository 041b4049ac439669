"""Readers and writers: declared-schema tables, raw match files, run snapshots."""
