"""Readers and writers for file directories, workbooks, sheet grids, CSV and stored tables."""
