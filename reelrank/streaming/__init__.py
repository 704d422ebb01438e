"""Structured Streaming jobs that incrementally update ranked lists, fact tables and alerts."""
