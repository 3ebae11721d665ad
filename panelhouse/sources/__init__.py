"""Landed inputs, staging, extracts and file-system helpers."""
