"""Structured Streaming jobs that incrementally update stored tables as rosters arrive.

Workbooks can arrive weeks late, so no job uses a watermark and late data is always processed.
"""
