"""Build and test telemetry analytics for a device fleet, on Spark.

The package turns broker records of build and test events into a typed event
lake, live per-device-pair build health, and batch marts (daily build health,
test flakiness), plus the roll-ups, labels and data-quality reports a
dashboard and an operator need. Every operator is a ``DataFrame -> DataFrame``
function built from Spark built-ins, shared by batch and streaming jobs.
"""

from fleetlens.session import build_session, ensure_utc, work_dir

__all__ = ["build_session", "ensure_utc", "work_dir"]
