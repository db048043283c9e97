"""Batch jobs and reports over rosters.

Each module contains DataFrame transformations and `run_*` entry points that apply them to the
tables in a data directory. Unless documented otherwise, a `shifts` argument holds cleaned rows
with the required-shift flag, as returned by `enrich.load_shifts`.
"""
