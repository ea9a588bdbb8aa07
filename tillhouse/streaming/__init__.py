"""Incremental jobs that process all available data, stop, and resume from a checkpoint on the next run."""
