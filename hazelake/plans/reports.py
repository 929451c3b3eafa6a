"""Pollution reports over the model lineage.

Every report is defined on the enriched readings (model fact joined to the
station dimension). Those that average readings are computed from partial
sums per station code and period (see `hazelake.operators.aggregates`),
which gives the same means while the station join and the final shuffle
see one row per station, period and pollutant instead of one per reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.functions import aqi_band, month_start, round_half_away, year_of
from hazelake.operators import city_means, join_stations, reading_partials, unpivot_partials
from hazelake.plans.dashboard import DASHBOARD_BASE_SQL
from hazelake.plans.models import ENRICHED_READINGS_SQL, fact_readings, long_readings
from hazelake.pollutants import FIRST_YEAR, LAST_YEAR, METRO_CITIES

TREND_ORDER = ("city", "year", "parameter")


def period_city_means(
    staged: DataFrame,
    stations: DataFrame,
    period: str | None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Means per city, period ('year', 'month' or None for all time) and
    parameter, with n_values and n_rows."""
    if period == "year":
        by = [year_of("datetime").alias("year")]
    elif period == "month":
        by = [month_start("datetime").alias("month")]
    elif period is None:
        by = []
    else:
        raise ValueError(f"unknown period {period!r}")
    keys = [period] if period else []
    partials = reading_partials(staged, by)
    long = unpivot_partials(partials, ["station_code", *keys])
    return city_means(long, stations, keys, keep_empty=keep_empty)


def _trend(means: DataFrame, with_band: bool) -> DataFrame:
    cols = [
        "city",
        "year",
        "parameter",
        round_half_away("avg_value").alias("avg_value"),
    ]
    if with_band:
        # The band is taken from the unrounded mean: 50.004 shows as 50.0
        # but is already 'Moderate'.
        cols.append(aqi_band("avg_value").alias("aqi_category"))
    return means.select(*cols).orderBy(*TREND_ORDER)


def report_trend(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Rounded yearly mean and band per city (NULL included), year and
    pollutant, ordered by city, year, parameter."""
    return _trend(period_city_means(staged, stations, "year"), with_band=True)


def report_summary(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """All-time mean per city and pollutant, unrounded and unordered."""
    return period_city_means(staged, stations, None).select("city", "parameter", "avg_value")


def report_yearly(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Unrounded yearly mean per year, city and pollutant, in that order."""
    means = period_city_means(staged, stations, "year")
    return means.select("year", "city", "parameter", "avg_value").orderBy(
        "year", "city", "parameter"
    )


def report_monthly(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Unrounded monthly mean and reading count per city and pollutant."""
    means = period_city_means(staged, stations, "month")
    return means.select(
        "city",
        "month",
        "parameter",
        "avg_value",
        F.col("n_values").alias("n_readings"),
    )


def _keep_years(staged: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Lines of these years, by a range that the scan can skip files with."""
    start, end = (F.lit(f"{year:04d}-01-01").cast("timestamp") for year in (first_year, last_year + 1))
    return staged.where((F.col("datetime") >= start) & (F.col("datetime") < end))


def _keep_stations(staged: DataFrame, chosen: DataFrame) -> DataFrame:
    """Lines of the chosen stations only, before anything is aggregated."""
    codes = chosen.select(F.col("file_name").alias("station_code")).distinct()
    return staged.join(codes, "station_code", "left_semi")


def report_cities(
    staged: DataFrame,
    stations: DataFrame,
    cities: Sequence[str] = ("Mumbai",),
) -> DataFrame:
    """Rounded yearly mean for the listed cities (exact, case-sensitive
    match), no band, ordered by city, year, parameter."""
    chosen = stations.where(F.col("city").isin(list(cities)))
    means = period_city_means(_keep_stations(staged, chosen), chosen, "year").where(F.col("city").isin(list(cities)))
    return _trend(means, with_band=False)


def report_city_trend(staged: DataFrame, stations: DataFrame, city: str = "Mumbai") -> DataFrame:
    """The rounded yearly trend of one city."""
    return report_cities(staged, stations, [city])


def report_metro_trend(
    staged: DataFrame,
    stations: DataFrame,
    cities: Sequence[str] = METRO_CITIES,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """`report_trend` restricted to the metro cities and a year range."""
    chosen = stations.where(F.col("city").isin(list(cities)))
    lines = _keep_stations(_keep_years(staged, first_year, last_year), chosen)
    means = period_city_means(lines, chosen, "year")
    return _trend(means.where(F.col("city").isin(list(cities))), with_band=True)


def report_category(enriched: DataFrame) -> DataFrame:
    """The band of every single reading, with its city and pollutant."""
    return enriched.select("city", "parameter", "value", aqi_band("value").alias("aqi_category"))


def reading_band_counts(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings per city, year, pollutant and band.

    Readings are banded and counted per station code first, so the join and
    the shuffle carry at most four rows per station, year and pollutant.
    """
    fact = fact_readings(long_readings(staged))
    per_station = fact.groupBy(
        "station_code",
        year_of("datetime").alias("year"),
        "parameter",
        aqi_band("value").alias("aqi_category"),
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = join_stations(per_station, stations, columns=("city",))
    return joined.groupBy("city", "year", "parameter", "aqi_category").agg(
        F.sum("n").alias("n_readings")
    )


def lineage_gap_report(warehouse_base: DataFrame, model_trend: DataFrame) -> DataFrame:
    """Keys where the stored-table dashboard and the model report differ.

    A key differs when it is present on one side only, when the means
    differ (NULL differs from a number, NaN equals NaN) or when the bands
    differ.
    """
    w = warehouse_base.select(
        *TREND_ORDER,
        F.col("avg_value").alias("warehouse_avg"),
        F.col("aqi_category").alias("warehouse_category"),
        F.lit(True).alias("_in_w"),
    )
    m = model_trend.select(
        *TREND_ORDER,
        F.col("avg_value").alias("model_avg"),
        F.col("aqi_category").alias("model_category"),
        F.lit(True).alias("_in_m"),
    )
    joined = w.join(m, [w[k].eqNullSafe(m[k]) for k in TREND_ORDER], "full_outer").select(
        *[F.coalesce(w[k], m[k]).alias(k) for k in TREND_ORDER],
        "warehouse_avg",
        "warehouse_category",
        "model_avg",
        "model_category",
        "_in_w",
        "_in_m",
    )
    differs = (
        F.col("_in_w").isNull()
        | F.col("_in_m").isNull()
        | ~F.col("warehouse_avg").eqNullSafe(F.col("model_avg"))
        | ~F.col("warehouse_category").eqNullSafe(F.col("model_category"))
    )
    return joined.where(differs).drop("_in_w", "_in_m")


# Reference SQL (DuckDB dialect) over the input tables registered by name.
_BAND_SQL = (
    "CASE WHEN {m} <= 50 THEN 'Good' WHEN {m} <= 100 THEN 'Moderate' "
    "WHEN {m} <= 200 THEN 'Poor' ELSE 'Very Poor' END"
)
_ENRICHED = f"({ENRICHED_READINGS_SQL})"
_YEAR = "CAST(year(datetime) AS BIGINT)"
_METRO_LIST = ", ".join(f"'{c}'" for c in METRO_CITIES)

REPORT_TREND_SQL = (
    f"SELECT city, {_YEAR} AS year, parameter, round(avg(value), 2) AS avg_value, "
    f"{_BAND_SQL.format(m='avg(value)')} AS aqi_category FROM {_ENRICHED} "
    "GROUP BY ALL ORDER BY city NULLS FIRST, year NULLS FIRST, parameter"
)
REPORT_SUMMARY_SQL = f"SELECT city, parameter, avg(value) AS avg_value FROM {_ENRICHED} GROUP BY ALL"
REPORT_YEARLY_SQL = (
    f"SELECT {_YEAR} AS year, city, parameter, avg(value) AS avg_value FROM {_ENRICHED} "
    "GROUP BY ALL ORDER BY year NULLS FIRST, city NULLS FIRST, parameter"
)
REPORT_CATEGORY_SQL = (
    f"SELECT city, parameter, value, {_BAND_SQL.format(m='value')} AS aqi_category FROM {_ENRICHED}"
)
REPORT_CITIES_SQL = (
    f"SELECT city, {_YEAR} AS year, parameter, round(avg(value), 2) AS avg_value "
    f"FROM {_ENRICHED} WHERE city IN ('Mumbai') GROUP BY ALL "
    "ORDER BY city, year NULLS FIRST, parameter"
)
REPORT_CITY_TREND_SQL = REPORT_CITIES_SQL
REPORT_METRO_TREND_SQL = (
    f"SELECT city, {_YEAR} AS year, parameter, round(avg(value), 2) AS avg_value, "
    f"{_BAND_SQL.format(m='avg(value)')} AS aqi_category FROM {_ENRICHED} "
    f"WHERE city IN ({_METRO_LIST}) AND year(datetime) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} "
    "GROUP BY ALL ORDER BY city, year, parameter"
)
REPORT_MONTHLY_SQL = (
    "SELECT city, date_trunc('month', datetime) AS month, parameter, avg(value) AS avg_value, "
    f"count(*) AS n_readings FROM {_ENRICHED} GROUP BY ALL"
)
READING_BAND_COUNTS_SQL = (
    f"SELECT city, {_YEAR} AS year, parameter, {_BAND_SQL.format(m='value')} AS aqi_category, "
    f"count(*) AS n_readings FROM {_ENRICHED} GROUP BY ALL"
)

LINEAGE_GAP_REPORT_SQL = (
    f"WITH w AS ({DASHBOARD_BASE_SQL}), m AS ({REPORT_METRO_TREND_SQL}) "
    "SELECT coalesce(w.city, m.city) AS city, coalesce(w.year, m.year) AS year, "
    "coalesce(w.parameter, m.parameter) AS parameter, w.avg_value AS warehouse_avg, "
    "w.aqi_category AS warehouse_category, m.avg_value AS model_avg, "
    "m.aqi_category AS model_category FROM w FULL OUTER JOIN m "
    "ON w.city = m.city AND w.year = m.year AND w.parameter = m.parameter "
    "WHERE w.city IS NULL OR m.city IS NULL OR w.avg_value IS DISTINCT FROM m.avg_value "
    "OR w.aqi_category IS DISTINCT FROM m.aqi_category"
)
