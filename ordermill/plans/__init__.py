"""Batch jobs. Each writes its results to an output folder and is safe to rerun."""
