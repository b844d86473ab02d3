"""Scans, sinks and the table store."""
