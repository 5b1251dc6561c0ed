"""Readers and writers for landing folders, CSV files, workbooks and warehouse tables."""
