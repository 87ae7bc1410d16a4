"""Structured Streaming jobs: continuous scoring of deliveries and daily emission windows."""
