"""Structured Streaming jobs: restartable ingest and continuously maintained reports.

Every job reads files as they arrive in a folder, keeps its progress in a checkpoint and
writes through idempotent steps, so a stopped job resumes where it was and a replayed
micro-batch changes nothing.
"""
