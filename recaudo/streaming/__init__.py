"""Structured Streaming jobs over arriving payments and the keyed result
tables they keep current."""
