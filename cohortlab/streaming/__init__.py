"""Structured Streaming jobs over the deployed models' score log."""
