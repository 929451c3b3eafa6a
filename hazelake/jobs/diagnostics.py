"""Quality and file diagnostics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazelake.jobs._warehouse import land_uploads, staged_lines
from hazelake.plans import catalog
from hazelake.plans.incremental import merge_fact_by_file, resume_landing
from hazelake.plans import landing as landing_plan
from hazelake.plans import quality
from hazelake.sources import Lake
from hazelake.sources.headers import validate_deliveries


def station_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return catalog.station_file_catalog(lake.raw_lines(), lake.uploads())


def raw_row_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.raw_row_issues(Lake(spark, data_dir).raw_lines())


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.station_coverage(staged_lines(Lake(spark, data_dir)))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.duplicate_readings_report(staged_lines(Lake(spark, data_dir)))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.duplicate_files(Lake(spark, data_dir).raw_lines())


def duplicate_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_station_codes(Lake(spark, data_dir).stations())


def unmatched_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return quality.unmatched_station_readings(staged_lines(lake), lake.stations())


def idle_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return quality.idle_stations(lake.stations(), staged_lines(lake))


def land_files(spark: SparkSession, data_dir: str, source_root: str = "") -> DataFrame:
    """Copy uploaded files to the lake; returns which upload made each landed file.

    `source_root` is put before the paths of the upload log. Logged files that don't
    exist are listed as missing in the table `landing_log` and don't stop the job.
    """
    return land_uploads(Lake(spark, data_dir), source_root)


def upload_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_plan.upload_failures(Lake(spark, data_dir).uploads())


def land_files_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the upload log run by run, resuming after the last committed run."""
    lake = Lake(spark, data_dir)
    return resume_landing(lake.uploads(), lake.table_path("landing_runs"))


def fact_merge_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored fact current by replacing each newly landed file's rows."""
    lake = Lake(spark, data_dir)
    return merge_fact_by_file(lake.raw_lines(), lake.uploads(), lake.table_path("fact_merge"))


def header_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered export files whose header names or column order are wrong, and those accepted."""
    return validate_deliveries(Lake(spark, data_dir).delivered_files())
