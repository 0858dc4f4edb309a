"""Structured Streaming jobs over arriving claim documents and claim lines."""
