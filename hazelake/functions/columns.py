"""Scalar column functions.

All of them are compositions of built-in Spark SQL functions, so they
stay inside whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station code inside an export file path: the upper-case letters and digits
# between a hyphen and ".csv", e.g. "aqi_data/1734-KA107.csv" -> "KA107".
STATION_PATTERN = r"-([A-Z0-9]+)\.csv"

# Timestamp layout of the `From Date` column; the text carries no zone and
# is read as UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text accepted as a reading: a decimal or exponent number, or NaN.
NUMBER_PATTERN = r"\A(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"

# Severity bands, in increasing order, and the upper bound (inclusive) of
# each but the last. The same thresholds apply to every pollutant.
BANDS: tuple[str, ...] = ("Good", "Moderate", "Poor", "Very Poor")
BAND_LIMITS: tuple[float, ...] = (50.0, 100.0, 200.0)
# Heatmap level of each band.
BAND_LEVELS: dict[str, int] = {"Good": 1, "Moderate": 2, "Poor": 3, "Very Poor": 4}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_code(path: Column | str, pattern: str = STATION_PATTERN) -> Column:
    """First capture of `pattern` in a file path, or NULL when it does not match."""
    return F.nullif(F.regexp_extract(_col(path), pattern, 1), F.lit(""))


def is_csv_path(path: Column | str) -> Column:
    """True for paths of finished CSV files (case-sensitive `.csv` ending)."""
    return _col(path).endswith(".csv")


def parse_timestamp(text: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse zone-less text as a timestamp in the session zone (UTC for
    every job, see `hazelake.session.configure`).

    NULL stays NULL; any other text that does not parse fails the job, so a
    broken export can never slip into the fact with a missing date.
    """
    text = _col(text)
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit("unparsable timestamp: "), text)).cast("timestamp"),
        )
    )


def reading_value(text: Column | str) -> Column:
    """Convert the text of a reading to a double.

    Numbers (including exponents) and NaN convert; anything else such as
    'NA', 'None' or empty text, and NULL, gives NULL. The explicit pattern
    keeps Spark from accepting forms like '1d' or padded text.
    """
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def aqi_band(value: Column | str, null_label: str | None = None) -> Column:
    """Severity band of a concentration or a mean.

    NULL and NaN fall through every comparison and land in the last band,
    as missing data does on the dashboard. Pass `null_label` to show a
    missing value (NULL, not NaN) under its own label instead.
    """
    value = _col(value)
    expr = F.when(value <= BAND_LIMITS[0], BANDS[0])
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label)).when(value <= BAND_LIMITS[0], BANDS[0])
    for limit, band in zip(BAND_LIMITS[1:], BANDS[1:-1]):
        expr = expr.when(value <= limit, band)
    return expr.otherwise(BANDS[-1])


def band_level(band: Column | str) -> Column:
    """Heatmap level (1-4) of a band label; NULL for anything else."""
    band = _col(band)
    expr = None
    for label, level in BAND_LEVELS.items():
        expr = (F.when if expr is None else expr.when)(band == label, F.lit(level).cast("bigint"))
    return expr


def round_half_away(value: Column | str, digits: int = 2) -> Column:
    """Round a mean to `digits` decimals, halves away from zero; NaN stays NaN."""
    return F.round(_col(value), digits)


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp in the session zone (UTC), as bigint."""
    return F.year(_col(ts)).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a timestamp."""
    return F.date_trunc("month", _col(ts))


def landing_path(source_path: Column | str, prefix: str = "aqi_data/") -> Column:
    """Lake path of a local file: `prefix` followed by its base name."""
    return F.concat(F.lit(prefix), F.substring_index(_col(source_path), "/", -1))
