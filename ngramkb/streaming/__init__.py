"""Structured Streaming jobs over a live feed of corpus lines and prediction requests."""
