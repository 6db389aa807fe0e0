"""Structured Streaming jobs over the access log, with checkpoints so a restart neither loses nor
repeats rows."""
