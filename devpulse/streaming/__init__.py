"""Structured Streaming jobs: keep the warehouse tables current as records arrive."""
