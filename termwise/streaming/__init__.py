"""Structured Streaming jobs over the change feed and the request log.

Each job reads its table as a file stream with a declared schema, keeps
its progress in a checkpoint under the shared work folder, and runs until
the available input is processed (``availableNow``).  Running a job again
resumes from its checkpoint: nothing is applied twice or skipped.
"""
