"""Batch jobs that read, rebuild and publish whole tables."""

__all__ = []
