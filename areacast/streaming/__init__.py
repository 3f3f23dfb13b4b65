"""Structured Streaming forms of the daily runs and of JSON landing."""
