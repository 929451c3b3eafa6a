"""Jobs of the model lineage and the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazelake.jobs import _warehouse as stored
from hazelake.plans import models as model_plan
from hazelake.plans import reports as report_plan
from hazelake.plans import warehouse as warehouse_plan
from hazelake.plans.quality import quality_report as _quality_report
from hazelake.pollutants import FIRST_YEAR, LAST_YEAR, RAW_COLUMNS
from hazelake.sources import Lake, register_csv_table


def raw_readings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines of finished `.csv` files as table `aqi_ext`, all text."""
    return Lake(spark, data_dir).raw_lines("aqi_ext").select(*RAW_COLUMNS)


def _publish(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return model_plan.publish_model_views(spark, lake.raw_lines(), lake.stations())


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines, published as view `stg_aqi`."""
    _publish(spark, data_dir)
    return spark.table(model_plan.STAGED_VIEW)


def long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows per line, missing values kept, published as `int_aqi_long`."""
    _publish(spark, data_dir)
    return spark.table(model_plan.LONG_VIEW)


def fact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long readings with a value, published as `fact_aqi`."""
    _publish(spark, data_dir)
    return spark.table(model_plan.FACT_VIEW)


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows unchanged, published as `stg_stations` and `dim_stations`."""
    _publish(spark, data_dir)
    return spark.table(model_plan.DIM_VIEW)


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model fact joined to the station dimension, after publishing all views."""
    return _publish(spark, data_dir)


def warehouse_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `aqi_fact` (by month, clustered by pollutant) and read it back."""
    lake = Lake(spark, data_dir)
    stored.build_fact_table(lake)
    return stored.stored_fact(lake)


def warehouse_stations_build(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Register `stations_ext`, write `stations_info` and read it back.

    With `csv_dir`, both come from the metadata files there; a malformed line
    fails the job and leaves the stored stations as they were.
    """
    lake = Lake(spark, data_dir)
    if csv_dir is None:
        stored.build_stations_table(lake)
    else:
        register_csv_table(spark, "stations_ext", csv_dir, strict=True)
        warehouse_plan.load_stations(spark, csv_dir, lake.table_path(stored.STATIONS_INFO))
    return stored.stored_stations(lake)


def warehouse_enriched_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact, stations and `aqi_enriched`; return the enriched table."""
    lake = Lake(spark, data_dir)
    stored.build_warehouse(lake)
    return stored.stored_enriched(lake)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, rebuild every table, store the checks; returns `aqi_enriched`."""
    return stored.refresh_warehouse(Lake(spark, data_dir))


def fact_year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows of 2010-2023, reading only those months."""
    lake = Lake(spark, data_dir)
    stored.ensure_warehouse(lake)
    return stored.stored_fact(lake, FIRST_YEAR, LAST_YEAR)


def fact_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing readings per month and pollutant of the fact."""
    return warehouse_plan.fact_month_profile(stored.staged_lines(Lake(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen declared checks over the stored tables, written as a table."""
    lake = Lake(spark, data_dir)
    stored.ensure_warehouse(lake)
    checks = _quality_report(
        stored.stations_ext(lake), stored.stored_fact(lake), stored.stored_stations(lake), stored.stored_enriched(lake)
    )
    return stored.write_table(checks, lake.table_path(stored.QUALITY))


REPORT_VIEWS = (
    "report_trend",
    "report_summary",
    "report_category",
    "report_yearly",
    "report_cities",
    "report_city_trend",
    "report_metro_trend",
)


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every model and report view, store the starter tables and
    write the check results; returns the checks."""
    lake = Lake(spark, data_dir)
    enriched = model_plan.publish_model_views(spark, lake.raw_lines(), lake.stations())
    staged = spark.table(model_plan.STAGED_VIEW)
    dim = spark.table(model_plan.DIM_VIEW)
    report_plan.report_trend(staged, dim).createOrReplaceTempView("report_trend")
    report_plan.report_summary(staged, dim).createOrReplaceTempView("report_summary")
    report_plan.report_category(enriched).createOrReplaceTempView("report_category")
    report_plan.report_yearly(staged, dim).createOrReplaceTempView("report_yearly")
    report_plan.report_cities(staged, dim).createOrReplaceTempView("report_cities")
    report_plan.report_city_trend(staged, dim).createOrReplaceTempView("report_city_trend")
    report_plan.report_metro_trend(staged, dim).createOrReplaceTempView("report_metro_trend")
    seed = stored.write_table(model_plan.example_seed(spark), lake.table_path("example_seed"))
    stored.write_table(model_plan.example_filtered(seed), lake.table_path("example_filtered"))
    stored.ensure_warehouse(lake)
    checks = _quality_report(
        stored.stations_ext(lake), stored.stored_fact(lake), stored.stored_stations(lake), stored.stored_enriched(lake)
    )
    return stored.write_table(checks, lake.table_path("model_checks"))
