"""Readers and writers for the study's tables, run results and models."""
