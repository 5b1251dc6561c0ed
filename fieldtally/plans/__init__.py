"""Batch jobs that combine operators with stored tables and published files."""
