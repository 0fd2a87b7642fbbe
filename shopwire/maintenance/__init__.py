"""Maintenance jobs for stored data: time travel, recovery, compaction, erasure and refresh.

Each job is safe to rerun after an interruption, and none deletes the files it supersedes.
"""
