"""Structured Streaming jobs over broker records and captured chat."""
