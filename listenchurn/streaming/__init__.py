"""Structured Streaming jobs: landing lines and keeping tables current."""
