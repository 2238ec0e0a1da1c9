"""Fixed names and defaults shared by every layer."""

from __future__ import annotations

import datetime as dt

# The curated key and the column order of a curated row.
KEY = ["city_code", "timestamp"]
MEASURES = ["temperature", "humidity", "precipitation", "wind_speed"]
CURATED_COLUMNS = ["city_code", "timestamp", "latitude", "longitude"] + MEASURES
VALUE_COLUMNS = ["latitude", "longitude"] + MEASURES

# Arrival order of rows in the cleansed layer written by earlier runs (later is larger).
CLEANSED_ARRIVAL = ["run_id", "source_file", "pos"]
# Arrival order of rows flattened from landed documents (later is larger).
LANDED_ARRIVAL = ["run_id", "response_id", "pos"]

# The archive request: the four hourly variables, in UTC, from the first day of history.
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m"
REQUEST_TIMEZONE = "UTC"
HISTORY_START = dt.date(2016, 1, 1)

# Field names of an archive document and the curated measure each one feeds.
DOCUMENT_MEASURES = {
    "temperature_2m": "temperature",
    "relative_humidity_2m": "humidity",
    "precipitation": "precipitation",
    "wind_speed_10m": "wind_speed",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"

# Landing files are named <city_code>_raw.json.
LANDING_SUFFIX = "_raw.json"

# The bundled snapshot tables end on 2027-01-07; their reports are stated as of the next day.
SNAPSHOT_AS_OF = dt.date(2027, 1, 8)
