"""Readings counted once, with cleaned station data, and what they show over time.

Export files overlap and are delivered again, and station metadata repeats with
other spellings. These datasets take one value per station, time and pollutant
and one row per station code, so neither can double a mean or hide a city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hazelake.functions.columns import BAND_LIMITS
from hazelake.plans.models import FACT_READINGS_SQL
from hazelake.plans.reports import REPORT_YEARLY_SQL
from hazelake.plans.warehouse import PARTITION_COLUMN, lines_by_month
from hazelake.pollutants import POLLUTANTS

# Former city names and the names that the reports use.
RENAMED_CITIES: dict[str, str] = {
    "Bangalore": "Bengaluru",
    "Bombay": "Mumbai",
    "Calcutta": "Kolkata",
}

STATION_DETAILS = ("city", "state", "agency")

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n_versions", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
    ]
)


def trimmed_stations(stations: DataFrame) -> DataFrame:
    """Station rows without outer spaces, empty text as NULL, cities by one spelling."""
    columns = ("file_name", *STATION_DETAILS)
    trimmed = stations.select(*[F.nullif(F.trim(c), F.lit("")).alias(c) for c in columns])
    return trimmed.withColumn("city", F.initcap("city")).replace(RENAMED_CITIES, subset="city")


def clean_stations(stations: DataFrame) -> DataFrame:
    """One row per station code.

    city, state and agency are those on which all rows of the code agree, else
    NULL; `conflicting` tells that they disagree on one of them, `n_records` how
    many rows the code has. Rows without a code are left out.
    """
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in STATION_DETAILS]
    differ = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in STATION_DETAILS]
    return (
        trimmed_stations(stations)
        .where("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(*agreed, (differ[0] | differ[1] | differ[2]).alias("conflicting"), F.count("*").alias("n_records"))
    )


def curated_readings(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station, time and pollutant, with the station's cleaned details.

    `value` is the mean of the `n_versions` distinct values reported for it.
    Readings without a station code, a time or a number are left out.
    """
    lines = lines_by_month(staged).where("station_code IS NOT NULL AND datetime IS NOT NULL")
    # Adding 0.0 makes one value of 0.0 and -0.0.
    sets = [F.collect_set(F.when(~F.isnan(p.column), F.col(p.column) + 0.0)).alias(p.column) for p in POLLUTANTS]
    versions = [F.struct(F.lit(p.label).alias("parameter"), F.col(p.column).alias("found")) for p in POLLUTANTS]
    total = F.aggregate(F.array_sort("found"), F.lit(0.0), lambda total, value: total + value)
    once = (
        lines.groupBy(PARTITION_COLUMN, "station_code", "datetime")
        .agg(*sets)
        .select("station_code", "datetime", F.inline(F.array(*versions)))
        .where(F.size("found") > 0)
        .select(
            "station_code",
            "datetime",
            "parameter",
            F.when(F.size("found") == 1, F.col("found")[0]).otherwise(total / F.size("found")).alias("value"),
            F.size("found").cast("long").alias("n_versions"),
        )
    )
    details = clean_stations(stations).select(F.col("file_name").alias("station_code"), *STATION_DETAILS)
    return once.join(details, "station_code", "left")


def pollution_episodes(curated: DataFrame, limit: float = BAND_LIMITS[-1]) -> DataFrame:
    """Unbroken runs of days on which a pollutant's mean in a city was above `limit`.

    A day without readings ends a run. The window works on one row per bad day,
    so its size is bounded by the number of days, not of readings.
    """
    days = (
        curated.where("city IS NOT NULL")
        .groupBy("city", "parameter", F.to_date("datetime").alias("day"))
        .agg(F.avg("value").alias("day_avg"))
        .where(F.col("day_avg") > limit)
    )
    nth = F.row_number().over(Window.partitionBy("city", "parameter").orderBy("day"))
    return (
        days.withColumn("run", F.date_sub("day", nth))
        .groupBy("city", "parameter", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.max("day_avg").alias("peak_avg"),
        )
        .drop("run")
    )


def city_trend_slopes(yearly: DataFrame) -> DataFrame:
    """Change per year of each city's pollutants: a least-squares line through the yearly means.

    `yearly` has city, parameter, year and avg_value. Every year counts alike;
    a city and pollutant with fewer than two years has no row.
    """
    return (
        yearly.where("city IS NOT NULL AND year IS NOT NULL AND NOT isnan(avg_value)")
        .groupBy("city", "parameter")
        .agg(
            F.regr_slope("avg_value", "year").alias("slope"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("n_years"),
        )
        .where("n_years >= 2")
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
_TRIMMED = ", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in ("file_name", "state", "agency"))
_TITLE = (
    "array_to_string(list_transform(string_split(nullif(trim(city, ' '), ''), ' '), "
    "lambda w: upper(w[1]) || lower(w[2:])), ' ')"
)
_RENAMED = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in RENAMED_CITIES.items())
CLEAN_STATIONS_SQL = (
    f"WITH titled AS (SELECT {_TRIMMED}, {_TITLE} AS title FROM aq_stations), "
    f"named AS (SELECT *, CASE title {_RENAMED} ELSE title END AS city FROM titled) "
    "SELECT file_name, "
    + ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in STATION_DETAILS)
    + ", greatest(count(DISTINCT city), count(DISTINCT state), count(DISTINCT agency)) > 1 AS conflicting, "
    "count(*) AS n_records FROM named WHERE file_name IS NOT NULL GROUP BY file_name"
)
CURATED_READINGS_SQL = (
    "SELECT station_code, datetime, parameter, value, n_versions, city, state, agency FROM ("
    "SELECT station_code, datetime, parameter, avg(DISTINCT value) AS value, count(DISTINCT value) AS n_versions "
    f"FROM ({FACT_READINGS_SQL}) WHERE station_code IS NOT NULL AND datetime IS NOT NULL AND NOT isnan(value) "
    f"GROUP BY ALL) r LEFT JOIN ({CLEAN_STATIONS_SQL}) s ON r.station_code = s.file_name"
)
POLLUTION_EPISODES_SQL = (
    "WITH days AS (SELECT city, parameter, datetime::DATE AS day, avg(value) AS day_avg "
    f"FROM ({CURATED_READINGS_SQL}) WHERE city IS NOT NULL GROUP BY ALL HAVING avg(value) > 200), "
    "runs AS (SELECT *, day - (row_number() OVER (PARTITION BY city, parameter ORDER BY day))::INT AS run FROM days) "
    "SELECT city, parameter, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, "
    "max(day_avg) AS peak_avg FROM runs GROUP BY city, parameter, run"
)
CITY_TREND_SLOPES_SQL = (
    "SELECT city, parameter, regr_slope(avg_value, year) AS slope, min(year) AS first_year, "
    f"max(year) AS last_year, count(*) AS n_years FROM ({REPORT_YEARLY_SQL}) "
    "WHERE city IS NOT NULL AND year IS NOT NULL AND NOT isnan(avg_value) "
    "GROUP BY city, parameter HAVING count(*) >= 2"
)
