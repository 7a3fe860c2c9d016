"""Structured Streaming jobs: slot replay, live dashboard, audit counts and rate-limit breaches."""
