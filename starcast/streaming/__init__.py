"""Structured Streaming jobs. Each resumes after a restart without losing or duplicating rows."""
