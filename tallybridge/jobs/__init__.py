"""Batch jobs that read data, apply operators and write results. Safe to rerun if interrupted."""
