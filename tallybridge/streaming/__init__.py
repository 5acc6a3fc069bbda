"""Structured Streaming jobs. No watermark is set, because late records must never be dropped.

Each ``start_*`` function takes streaming DataFrames and an output directory, which also holds the
checkpoint. A job restarted with the same directory resumes without data loss or duplicates.
"""
