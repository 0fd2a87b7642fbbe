"""Readers and writers for message streams, tables, the archive and job state."""
