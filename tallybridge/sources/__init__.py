"""Readers that load stored tables and raw input files into DataFrames with explicit schemas."""
