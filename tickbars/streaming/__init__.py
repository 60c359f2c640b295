"""Structured Streaming jobs: bars in append mode, and keyed bar tables kept up to date."""
