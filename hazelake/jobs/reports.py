"""Report jobs over the model lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.functions import year_of
from hazelake.jobs import _warehouse as stored
from hazelake.plans import dashboard as dashboard_plan
from hazelake.plans import models as model_plan
from hazelake.plans import reports as report_plan
from hazelake.operators import join_stations
from hazelake.pollutants import FIRST_YEAR, LAST_YEAR, READING_COLUMNS
from hazelake.sources import Lake


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed lines (stored once per input version) and the station dimension."""
    lake = Lake(spark, data_dir)
    return stored.staged_lines(lake), model_plan.dim_stations(lake.stations())


def report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_trend(*_inputs(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_summary(*_inputs(spark, data_dir))


def report_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_yearly(*_inputs(spark, data_dir))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_monthly(*_inputs(spark, data_dir))


def report_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_cities(*_inputs(spark, data_dir))


def report_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_city_trend(*_inputs(spark, data_dir))


def report_metro_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.report_metro_trend(*_inputs(spark, data_dir))


def report_category(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, dim = _inputs(spark, data_dir)
    enriched = model_plan.enriched_readings(model_plan.fact_readings(model_plan.long_readings(staged)), dim)
    return report_plan.report_category(enriched)


def reading_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.reading_band_counts(*_inputs(spark, data_dir))


def lineage_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stored-table dashboard base and the model metro report differ."""
    lake = Lake(spark, data_dir)
    stored.ensure_warehouse(lake)
    base = dashboard_plan.dashboard_base(stored.stored_enriched(lake, FIRST_YEAR, LAST_YEAR))
    return report_plan.lineage_gap_report(base, report_plan.report_metro_trend(*_inputs(spark, data_dir)))


def active_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per city and year.

    Each (station, year) with at least one reading is reduced to one row
    before the station join; the distinct count per city and year is then
    estimated with a mergeable HLL sketch (lgK 12, about 1.6% standard
    error, exact-listing mode for small counts).
    """
    staged, dim = _inputs(spark, data_dir)
    has_value = F.greatest(*[F.col(c).isNotNull() for c in READING_COLUMNS])
    per_station = (
        staged.where(has_value)
        .groupBy("station_code", year_of("datetime").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = join_stations(per_station, dim, columns=("city",))
    sketches = joined.groupBy("city", "year").agg(
        F.hll_sketch_agg("station_code", 12).alias("sketch")
    )
    return sketches.select(
        "city", "year", F.hll_sketch_estimate("sketch").cast("bigint").alias("n_stations")
    )
