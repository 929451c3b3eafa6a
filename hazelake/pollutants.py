"""The six pollutants measured by every station export, in report order.

One table drives staging (raw header column -> typed column), reshaping
(typed column -> pollutant label) and units, so the three can never drift.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Pollutant:
    raw_column: str  # sanitised header name in the export files
    column: str  # typed column of the staged readings
    label: str  # value of `parameter` in long form
    unit: str  # unit of the readings


# Raw header column, staged column, label and unit of each pollutant.
# CO is reported in mg/m3, the other five in ug/m3.
POLLUTANTS: tuple[Pollutant, ...] = (
    Pollutant("PM2_5__ug_m3_", "pm25", "PM2.5", "ug/m3"),
    Pollutant("PM10__ug_m3_", "pm10", "PM10", "ug/m3"),
    Pollutant("NO2__ug_m3_", "no2", "NO2", "ug/m3"),
    Pollutant("SO2__ug_m3_", "so2", "SO2", "ug/m3"),
    Pollutant("CO__mg_m3_", "co", "CO", "mg/m3"),
    Pollutant("Ozone__ug_m3_", "ozone", "Ozone", "ug/m3"),
)

READING_COLUMNS: tuple[str, ...] = tuple(p.column for p in POLLUTANTS)
RAW_READING_COLUMNS: tuple[str, ...] = tuple(p.raw_column for p in POLLUTANTS)
LABELS: tuple[str, ...] = tuple(p.label for p in POLLUTANTS)

# Columns of a raw export line after the header has been applied.
RAW_COLUMNS: tuple[str, ...] = (
    "source_file",
    "From_Date",
    *RAW_READING_COLUMNS,
    "Remarks",
)

# The eight metro cities of the dashboard and the metro report.
METRO_CITIES: tuple[str, ...] = (
    "Delhi",
    "Mumbai",
    "Bengaluru",
    "Chennai",
    "Kolkata",
    "Hyderabad",
    "Pune",
    "Ahmedabad",
)

# Year range of the dashboard and the metro report, both ends included.
FIRST_YEAR = 2010
LAST_YEAR = 2023
