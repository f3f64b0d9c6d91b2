"""Analytical, loading and posting jobs."""
