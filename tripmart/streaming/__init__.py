"""Structured Streaming variants of the loads.

Every job reads its source with ``readStream`` and a declared schema,
checkpoints its progress, and writes each micro-batch idempotently, so a job
that is stopped (or loses executors) and restarted with the same checkpoint
resumes without losing or duplicating rows.
"""
