"""Readers of the raw inputs: Parquet tables and delivered ';'-separated feed files."""
