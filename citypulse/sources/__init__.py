"""Readers that turn raw feeds and reference documents into typed DataFrames.

Every ingest keeps the rows it accepts and sets the rest aside in a rejects
DataFrame (raw line plus reason) instead of failing the job.
"""
