"""Structured Streaming jobs that keep warehouse tables up to date.

These jobs do not use watermarks: corrections must be accepted however late they arrive, and device clock
skew can span years.
"""
