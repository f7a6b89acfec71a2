"""Structured Streaming jobs that process feed files as they arrive.

Corrections can arrive more than a year late, so no stream uses a watermark or drops late data. Each
job stores its checkpoint and tables in a single directory and resumes from there on restart.
"""
