"""Jobs over readings counted once and cleaned station data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazelake.jobs._warehouse import staged_lines, write_table
from hazelake.jobs.reports import report_yearly
from hazelake.plans import air_quality_index, forecasts, like_for_like
from hazelake.plans import curated as plan
from hazelake.plans.warehouse import read_partitioned, with_month, write_partitioned
from hazelake.sources import Lake


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station code; rows without a code are stored in `stations_without_code`."""
    lake = Lake(spark, data_dir)
    without = lake.stations().where("coalesce(trim(file_name), '') = ''")
    write_table(without, lake.table_path("stations_without_code"))
    return plan.clean_stations(lake.stations())


def curated_readings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `curated_readings` by month and read it back."""
    lake = Lake(spark, data_dir)
    path = lake.table_path("curated_readings")
    write_partitioned(with_month(plan.curated_readings(staged_lines(lake), lake.stations())), path)
    return read_partitioned(spark, path, plan.CURATED_SCHEMA)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of consecutive days with a `Very Poor` mean, per city and pollutant."""
    lake = Lake(spark, data_dir)
    return plan.pollution_episodes(plan.curated_readings(staged_lines(lake), lake.stations()))


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The air-quality index of every city and day, and the pollutant that sets it."""
    lake = Lake(spark, data_dir)
    return air_quality_index.daily_air_quality_index(plan.curated_readings(staged_lines(lake), lake.stations()))


def city_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each pollutant rises or falls in each city, per year."""
    return plan.city_trend_slopes(report_yearly(spark, data_dir))


def city_month_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each city's monthly means, for the coming year and all past ones.

    The monthly means are stored first, in `monthly_means`: the forecast reads them three times.
    """
    lake = Lake(spark, data_dir)
    path = lake.table_path("monthly_means")
    write_table(forecasts.monthly_means(plan.curated_readings(staged_lines(lake), lake.stations())), path)
    return forecasts.city_month_forecasts(spark.read.parquet(path))


def like_for_like_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means of each city with the effect of opened and closed stations taken out."""
    lake = Lake(spark, data_dir)
    cells = like_for_like.station_years(plan.curated_readings(staged_lines(lake), lake.stations()))
    return like_for_like.like_for_like_trends(cells)
