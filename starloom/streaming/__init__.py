"""Structured Streaming jobs: feed files as they arrive, trainee scores as events stream."""
