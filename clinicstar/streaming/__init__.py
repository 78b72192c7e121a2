"""Structured Streaming jobs over the appointment extract."""
