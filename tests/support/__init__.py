"""Synthetic test data and single-node reference implementations for validating the jobs."""
