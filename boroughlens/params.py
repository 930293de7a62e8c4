"""Default run parameters: a fixed clock and full-history windows.

Jobs default to these so that a run over the same tables always returns the
same rows; pass other values for a live daily run.
"""

import datetime as dt

# Fixed clock of a run, the morning after the last event day.
NOW = dt.datetime(2026, 5, 2, 0, 0, 0)
TODAY = dt.date(2026, 5, 2)
# Default dashboard window: every day with a four-digit year, inclusive.
WINDOW_START = dt.date(1000, 1, 1)
WINDOW_END = dt.date(9999, 12, 31)
# Default ingest window: the same days, half-open.
INGEST_START = dt.date(1000, 1, 1)
INGEST_END = dt.date(9999, 12, 31)
# Default borough pair and borough of the comparison and trend reports.
TREND_BOROUGH = "BROOKLYN"
COMPARE_BOROUGHS = ("BROOKLYN", "QUEENS")
