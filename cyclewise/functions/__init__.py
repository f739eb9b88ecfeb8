"""Reusable column expressions (null-safe caps, guarded correlation, metrics)."""
