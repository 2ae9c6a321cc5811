"""Stock-availability metrics for a retail network with one hub and many stores, on Spark."""

from shelfwatch.periods import Periods, TimeWindow
from shelfwatch.session import build_session
from shelfwatch.sources.tables import Tables

__all__ = ["Periods", "Tables", "TimeWindow", "build_session"]
