"""Default parameters of the daily jobs.

The thresholds and weights below are the values the published tables are
defined with; every operator takes them as keyword arguments so callers can
change them.
"""

from __future__ import annotations

import datetime as _dt

# Default run date of the daily jobs.
DEFAULT_AS_OF = _dt.date(2026, 7, 1)

# Backfill window in days, for all three feeds.
BACKFILL_DAYS = 1825
# Fire perimeters older than this many years before as_of are ignored.
FIRE_YEAR_LOOKBACK = 6
# Radius in km within which an AQI monitor serves a city.
AQI_RADIUS_KM = 60.0
# Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0
# Half-width in degrees of the box around a city used to match fire perimeters.
FIRE_BOX_DEGREES = 1.0

# Fire forecast: days of history, horizon, year-over-year window.
FORECAST_HISTORY_DAYS = 1460
FORECAST_HORIZON_DAYS = 365
YOY_WINDOW_DAYS = 90
# AQI forecast history in months before as_of.
AQI_HISTORY_MONTHS = 60

# Metrics forecast by the seasonal model.
FIRE_METRICS = ("incident_count", "total_acres", "avg_acres", "max_acres")
# Categorical columns forecast by monthly mode.
FIRE_MODE_COLUMNS = ("most_common_incident", "most_common_agency", "most_common_source")
