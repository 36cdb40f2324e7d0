"""Predict hard-disk failures from daily SMART telemetry with PySpark."""

from spindlecast.panel import DISKS, Panel
from spindlecast.period import Period

__all__ = ["DISKS", "Panel", "Period"]
__version__ = "0.1.0"
