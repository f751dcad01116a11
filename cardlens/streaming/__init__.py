"""Structured Streaming jobs over the account feed and export files."""
