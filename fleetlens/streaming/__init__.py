"""Structured Streaming jobs: the cold path into the lake and the hot live path."""

from fleetlens.streaming import cold, hot, job, monitor, source

__all__ = ["cold", "hot", "job", "monitor", "source"]
