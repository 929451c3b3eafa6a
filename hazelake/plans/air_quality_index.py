"""A daily air-quality index per city: one figure for six pollutants, set by the worst of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazelake.functions import aqi_band
from hazelake.plans.curated import CURATED_READINGS_SQL

# Concentrations of each pollutant (CO in mg/m3, others in ug/m3) that stand for these indices.
INDICES = (0, 50, 100, 200, 300, 400)
HIGHEST = 500
CONCENTRATIONS: dict[str, tuple[float, ...]] = {
    "PM2.5": (0, 30, 60, 90, 120, 250),
    "PM10": (0, 50, 100, 250, 350, 430),
    "NO2": (0, 40, 80, 180, 280, 400),
    "SO2": (0, 40, 80, 380, 800, 1600),
    "CO": (0, 1, 2, 10, 17, 34),
    "Ozone": (0, 50, 100, 168, 208, 748),
}


def sub_index(parameter: Column, value: Column) -> Column:
    """The index of one pollutant's concentration: straight lines between the given points,
    the last one carried on to `HIGHEST`. Negative concentrations count as 0."""
    value = F.greatest(value, F.lit(0.0))
    found = F.lit(None).cast("double")
    for label, points in CONCENTRATIONS.items():
        lines = list(zip(points, points[1:], INDICES, INDICES[1:]))
        low, high, least, most = lines.pop()
        line = F.least(F.lit(float(HIGHEST)), least + (value - low) * (most - least) / (high - low))
        for low, high, least, most in reversed(lines):
            line = F.when(value <= high, least + (value - low) * (most - least) / (high - low)).otherwise(line)
        found = F.when(parameter == label, line).otherwise(found)
    return found


def daily_air_quality_index(curated: DataFrame) -> DataFrame:
    """Index, main pollutant and band of every city and day with readings.

    `curated` counts every reading once. A station's readings are averaged by day before
    stations are, so one that reports every minute weighs no more than an hourly one.
    Equal indices go to the pollutant whose name comes first.
    """
    day = F.to_date("datetime").alias("day")
    stations = curated.where("city IS NOT NULL").groupBy("city", "station_code", day, "parameter").agg(F.avg("value").alias("value"))
    cities = stations.groupBy("city", "day", "parameter").agg(F.avg("value").alias("value"))
    worst = F.min(F.struct((-sub_index(F.col("parameter"), F.col("value"))).alias("minus"), "parameter")).alias("worst")
    return cities.groupBy("city", "day").agg(worst).select(
        "city",
        "day",
        (-F.col("worst.minus")).alias("aqi"),
        F.col("worst.parameter").alias("main_parameter"),
        aqi_band(-F.col("worst.minus")).alias("aqi_category"),
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
_LINES = ", ".join(
    f"('{label}', {points[i]}, {points[i + 1] if i < 4 else 1e300}, {INDICES[i]}, "
    f"{(INDICES[i + 1] - INDICES[i])} / {points[i + 1] - points[i]}::DOUBLE)"
    for label, points in CONCENTRATIONS.items()
    for i in range(5)
)
DAILY_AIR_QUALITY_INDEX_SQL = (
    f"WITH lines(parameter, low, high, least, slope) AS (VALUES {_LINES}), "
    "stations AS (SELECT city, station_code, datetime::DATE AS day, parameter, avg(value) AS value "
    f"FROM ({CURATED_READINGS_SQL}) WHERE city IS NOT NULL GROUP BY ALL), "
    "cities AS (SELECT city, day, parameter, greatest(avg(value), 0) AS value FROM stations GROUP BY ALL), "
    f"indexed AS (SELECT city, day, c.parameter, min(least({HIGHEST}, least + (value - low) * slope)) AS aqi "
    "FROM cities c JOIN lines l ON c.parameter = l.parameter AND value BETWEEN low AND high GROUP BY ALL) "
    "SELECT city, day, aqi, parameter AS main_parameter, CASE WHEN aqi <= 50 THEN 'Good' "
    "WHEN aqi <= 100 THEN 'Moderate' WHEN aqi <= 200 THEN 'Poor' ELSE 'Very Poor' END AS aqi_category "
    "FROM indexed QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY aqi DESC, parameter) = 1"
)
