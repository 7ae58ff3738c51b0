"""Structured Streaming jobs over rating and watch-list arrivals."""
