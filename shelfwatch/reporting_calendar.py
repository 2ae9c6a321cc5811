"""Default dates for the predefined queries."""

from datetime import date, datetime

from shelfwatch.functions.clock import WEEK
from shelfwatch.periods import TimeWindow

# The reporting period: eight full weeks, from Monday to Monday.
REPORT_WINDOW = TimeWindow.parse("2024-01-08", "2024-03-04")

# The weekly run dates covering the reporting period, and the latest run.
RUN_DATES = tuple(date(2024, 1, 15) + week * WEEK for week in range(8))
RUN_DATE = RUN_DATES[-1]
RUN_WINDOW = TimeWindow.for_run(RUN_DATE)

# Train/test split dates: models are trained on earlier data and evaluated on data from these dates onward.
FORECAST_START = RUN_DATE - WEEK
HELD_OUT_ORDERS_START = REPORT_WINDOW.end - 2 * WEEK

# The live logs serve reports from this time onward; rows needed only by earlier reports are archived.
ARCHIVE_CUTOFF = datetime(2024, 2, 5)

FEBRUARY = TimeWindow.parse("2024-02-01", "2024-03-01")
# A window that is not aligned to the hour, to show the sale time lost by clamping intervals.
OFF_HOUR_WINDOW = TimeWindow.parse("2024-02-01 09:30", "2024-03-01 18:45")
