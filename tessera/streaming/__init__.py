"""Structured Streaming jobs over topic logs, notifications and dropped files."""
