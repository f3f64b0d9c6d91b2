"""Structured Streaming jobs that keep tables current as input arrives."""
