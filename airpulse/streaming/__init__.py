"""Structured Streaming jobs that keep the clean readings and their reports current."""
