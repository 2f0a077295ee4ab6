"""Readers of the given tables and landed files, staging, and exports."""
