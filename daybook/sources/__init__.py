"""Readers that turn landed records into typed DataFrames, and the stored-table I/O."""
