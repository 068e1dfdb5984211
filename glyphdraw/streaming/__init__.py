"""Structured Streaming jobs: landing, validation, capped and uncapped name responses, live counts."""
