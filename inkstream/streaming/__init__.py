"""Structured Streaming jobs: incremental silver loads, continuous landing, landing monitors."""
