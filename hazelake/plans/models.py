"""The model lineage: typed readings, long form, fact, station dimension and
their join, each published as a view that the next one reads.

    raw lines -> stg_aqi -> int_aqi_long -> fact_aqi --+
    station rows -> stg_stations -> dim_stations ------+-> aqi_enriched_model

All of them are lazy: publishing costs nothing until a report runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.functions import parse_timestamp, reading_value, station_code
from hazelake.operators import join_stations, unpivot_readings
from hazelake.pollutants import POLLUTANTS

STAGED_VIEW = "stg_aqi"
LONG_VIEW = "int_aqi_long"
FACT_VIEW = "fact_aqi"
STAGED_STATIONS_VIEW = "stg_stations"
DIM_VIEW = "dim_stations"
ENRICHED_VIEW = "aqi_enriched_model"


def staged_readings(raw: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings, one row per export line.

    station_code comes from the file name, datetime is the UTC `From_Date`
    (unparsable text fails the job), and each pollutant becomes a double:
    numbers and NaN convert, anything else gives NULL. Columns named in `keep`
    are passed on, such as `source_file`.
    """
    return raw.select(
        *keep,
        station_code("source_file").alias("station_code"),
        parse_timestamp("From_Date").alias("datetime"),
        *[reading_value(p.raw_column).alias(p.column) for p in POLLUTANTS],
    )


def long_readings(staged: DataFrame) -> DataFrame:
    """Six rows per typed line, one per pollutant, missing values kept."""
    return unpivot_readings(staged, ("station_code", "datetime"))


def fact_readings(long: DataFrame) -> DataFrame:
    """Long readings that have a value (NaN, zero and negatives stay)."""
    return long.where(F.col("value").isNotNull())


def dim_stations(stations: DataFrame) -> DataFrame:
    """Station metadata unchanged: no de-duplication, extra columns kept."""
    return stations.select("*")


def enriched_readings(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with the city, state and agency of their station."""
    return join_stations(fact, dim)


def publish_model_views(spark: SparkSession, raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Publish the model views in dependency order; returns the enriched view.

    Each view is defined over the one before it by name, so replacing an
    upstream view is picked up by everything downstream.
    """
    staged_readings(raw).createOrReplaceTempView(STAGED_VIEW)
    long_readings(spark.table(STAGED_VIEW)).createOrReplaceTempView(LONG_VIEW)
    fact_readings(spark.table(LONG_VIEW)).createOrReplaceTempView(FACT_VIEW)
    stations.select("*").createOrReplaceTempView(STAGED_STATIONS_VIEW)
    dim_stations(spark.table(STAGED_STATIONS_VIEW)).createOrReplaceTempView(DIM_VIEW)
    enriched_readings(spark.table(FACT_VIEW), spark.table(DIM_VIEW)).createOrReplaceTempView(
        ENRICHED_VIEW
    )
    return spark.table(ENRICHED_VIEW)


def example_seed(spark: SparkSession) -> DataFrame:
    """The starter table of the modelling project: ids 1 and NULL."""
    one = spark.range(1).select(F.lit(1).cast("bigint").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("bigint").alias("id"))
    return one.union(null)


def example_filtered(seed: DataFrame) -> DataFrame:
    """The starter table's row with id 1."""
    return seed.where(F.col("id") == 1)


def _sql_reading(raw_column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({raw_column}, "
        "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') "
        f"THEN CAST({raw_column} AS DOUBLE) END"
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
STAGED_READINGS_SQL = (
    "SELECT nullif(regexp_extract(source_file, '-([A-Z0-9]+)\\.csv', 1), '') AS station_code, "
    "strptime(From_Date, '%Y-%m-%d %H:%M:%S') AS datetime, "
    + ", ".join(f"{_sql_reading(p.raw_column)} AS {p.column}" for p in POLLUTANTS)
    + " FROM aq_raw_readings WHERE suffix(source_file, '.csv')"
)

LONG_READINGS_SQL = (
    f"WITH staged AS ({STAGED_READINGS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT station_code, datetime, '{p.label}' AS parameter, {p.column} AS value FROM staged"
        for p in POLLUTANTS
    )
)

FACT_READINGS_SQL = f"SELECT * FROM ({LONG_READINGS_SQL}) WHERE value IS NOT NULL"

ENRICHED_READINGS_SQL = (
    f"SELECT f.*, s.city, s.state, s.agency FROM ({FACT_READINGS_SQL}) f "
    "LEFT JOIN aq_stations s ON f.station_code = s.file_name"
)

RAW_READINGS_SCAN_SQL = "SELECT * FROM aq_raw_readings WHERE suffix(source_file, '.csv')"
DIM_STATIONS_SQL = "SELECT * FROM aq_stations"
