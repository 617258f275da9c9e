"""Readers and writers: landed tables, history snapshots and published exports."""
