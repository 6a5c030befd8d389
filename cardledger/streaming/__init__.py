"""Structured Streaming: import report files as their records arrive, and
keep running totals over what the imports load."""
