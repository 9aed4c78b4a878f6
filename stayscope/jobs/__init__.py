"""Batch jobs: each takes its inputs and an output location, and publishes its tables there."""
