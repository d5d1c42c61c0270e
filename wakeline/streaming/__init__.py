"""Structured Streaming jobs over a folder where message files arrive."""
