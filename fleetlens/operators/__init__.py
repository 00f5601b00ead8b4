"""DataFrame -> DataFrame operators: staging, marts, live view, analytics, quality."""

from fleetlens.operators import analytics, changelog, live, staging, windows

__all__ = ["analytics", "changelog", "live", "staging", "windows"]
