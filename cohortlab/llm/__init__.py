"""Operators that prepare text, web-page and embedding tables for training language models."""
