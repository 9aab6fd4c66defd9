"""Structured Streaming jobs over arriving crawl records."""
