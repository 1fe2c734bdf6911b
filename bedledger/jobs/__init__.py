"""Batch jobs that update the store or publish from it."""
