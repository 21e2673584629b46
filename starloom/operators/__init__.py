"""Reusable DataFrame operators: ordinals, analysis, sequences, dimensions, text index."""
