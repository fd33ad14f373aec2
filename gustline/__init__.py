"""Gustline: a Spark warehouse and analytics library for wind-turbine telemetry."""

from gustline.settings import Settings
from gustline.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse"]
__version__ = "0.1.0"
