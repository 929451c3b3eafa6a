"""Column expressions shared by every job (all JVM-side built-ins)."""

from hazelake.functions.columns import (
    BAND_LEVELS,
    BANDS,
    STATION_PATTERN,
    aqi_band,
    band_level,
    is_csv_path,
    landing_path,
    month_start,
    parse_timestamp,
    reading_value,
    round_half_away,
    station_code,
    year_of,
)

__all__ = [
    "BAND_LEVELS",
    "BANDS",
    "STATION_PATTERN",
    "aqi_band",
    "band_level",
    "is_csv_path",
    "landing_path",
    "month_start",
    "parse_timestamp",
    "reading_value",
    "round_half_away",
    "station_code",
    "year_of",
]
