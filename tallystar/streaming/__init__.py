"""Structured Streaming loads and running totals."""
