"""Structured Streaming jobs that incrementally update a stored result.

A wiki's feed can deliver edits days late and more than once, and none may be dropped. These jobs
therefore use no watermark or in-memory state: each micro-batch is merged into tables on disk, and
the result is independent of arrival order, batch boundaries and restarts.
"""
