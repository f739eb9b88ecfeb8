"""Structured Streaming versions of the incremental jobs, with restart-safe keyed outputs."""
