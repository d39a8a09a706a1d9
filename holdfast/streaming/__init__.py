"""Structured Streaming jobs that keep tables and totals current as change requests arrive."""
