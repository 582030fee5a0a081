"""Labels, thresholds and defaults shared by the flight-traffic jobs.

Every number here is a default; the job functions take it as a parameter.
"""

from __future__ import annotations

# Sentinel written in place of a missing estimated airport code.
UNKNOWN_AIRPORT = "UNKNOWN"

# Airport-confidence labels, from most to least trusted, plus the label for a
# missing track-to-airport distance.
CONFIDENCE_HIGH = "high"
CONFIDENCE_MEDIUM = "medium"
CONFIDENCE_LOW = "low"
CONFIDENCE_NO_DATA = "no_data"
CONFIDENCE_LABELS = (CONFIDENCE_HIGH, CONFIDENCE_MEDIUM, CONFIDENCE_LOW, CONFIDENCE_NO_DATA)

# Radius, in metres, inside which a single-candidate airport estimate is trusted.
# Three times this radius is still a medium-confidence estimate.
CONFIDENCE_RADIUS_M = 5000

# Mean Earth radius used by the haversine distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Relative-delay classes.
DELAY_SLOWER = "slower"
DELAY_FASTER = "faster"
DELAY_NORMAL = "normal"

# Report sizes and thresholds of the KPI jobs.
TOP_AIRPORTS = 25
TOP_ROUTES = 25
TOP_AIRPORT_HOURS = 25
TOP_SATURATED_SLOTS = 50
TOP_DELAYS = 50
CAPACITY_QUANTILE = 0.9
CAPACITY_MIN_SLOTS = 10
ROUTE_MIN_FLIGHTS = 5
DELAY_CLAMP_MIN = 120.0
HISTOGRAM_BINS = 50
PROFILE_CAP_QUANTILE = 0.99
SAMPLE_TRACK_MIN_POINTS = 50

# Export files the loader takes: Snappy-compressed Parquet parts. Names that
# start with "_" (job markers) or "." (hidden checksums) are never data.
EXPORT_FILE_SUFFIX = ".snappy.parquet"

# Default language of day names in the date dimension.
DEFAULT_DAY_LANGUAGE = "en"

# Seconds per hour and per day, for zone-free calendar arithmetic on epochs.
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
