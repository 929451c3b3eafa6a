"""Jobs that start from delivered export files instead of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.jobs._warehouse import ENRICHED, FACT, STAGED_LINES, STATIONS_INFO, write_table
from hazelake.plans import revisions
from hazelake.plans import warehouse as wh
from hazelake.pollutants import RAW_COLUMNS
from hazelake.sources import Lake
from hazelake.sources.deliveries import delivered_lines, harmonised_deliveries, parsed_deliveries

REJECTED = "rejected_deliveries"
# Keeps white space. An empty field reads as NULL, quoted or not; neither is a reading.
_CSV = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _parsed(lake: Lake) -> DataFrame:
    """Deliveries parsed once and stored; those rejected are recorded with their reason."""
    parsed = write_table(parsed_deliveries(lake.delivered_files()), lake.table_path("parsed_deliveries"))
    rejected = parsed.where("reason IS NOT NULL").select("delivery_id", "source_file", "reason")
    write_table(rejected, lake.table_path(REJECTED))
    return parsed


def delivered_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered files, each with the path of its file."""
    return delivered_lines(_parsed(Lake(spark, data_dir)))


def undated_files(lines: DataFrame) -> DataFrame:
    """Files with a `From_Date` that is no valid time: source_file."""
    return lines.where(revisions.undated()).select("source_file").distinct()


def warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact, stations and enriched table from delivered files; returns the enriched table.

    A file with an unreadable date is held back whole and recorded in
    `held_back_files`. The others land as CSV, a folder for each file, and are
    read from there as table `aqi_ext`.
    """
    lake = Lake(spark, data_dir)
    root = lake.table_path("from_files")
    lines = delivered_lines(_parsed(lake))
    held = write_table(undated_files(lines).withColumn("reason", F.lit("unreadable_date")), f"{root}/held_back_files")
    accepted = lines.join(held, "source_file", "left_anti")
    landed = f"{root}/aqi_data"
    accepted.repartition("source_file").write.mode("overwrite").options(**_CSV).partitionBy("source_file").csv(landed)
    schema = ", ".join(f"{c} string" for c in (*RAW_COLUMNS[1:], RAW_COLUMNS[0]))
    spark.read.schema(schema).options(**_CSV).csv(landed).createOrReplaceTempView("aqi_ext")
    return _warehouse(lake, spark.table("aqi_ext"), root)


def _warehouse(lake: Lake, lines: DataFrame, root: str) -> DataFrame:
    """Write fact, stations and enriched table of the given raw lines; returns the last."""
    spark = lake.spark
    wh.build_fact(lines, f"{root}/{FACT}", f"{root}/{STAGED_LINES}")
    wh.build_stations(lake.stations(), f"{root}/{STATIONS_INFO}")
    wh.build_enriched(spark, f"{root}/{FACT}", spark.read.parquet(f"{root}/{STATIONS_INFO}"), f"{root}/{ENRICHED}")
    return wh.read_enriched(spark, f"{root}/{ENRICHED}")


def harmonised_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """`warehouse_from_files` for files of differing layouts: columns bind by name, times may be
    written day first. Rejected deliveries are recorded with their reason; an earlier delivery
    of the file then counts."""
    lake = Lake(spark, data_dir)
    root = lake.table_path("harmonised")
    parsed = write_table(harmonised_deliveries(lake.delivered_files()), f"{root}/parsed_deliveries")
    rejected = parsed.where("reason IS NOT NULL").select("delivery_id", "source_file", "reason")
    write_table(rejected, f"{root}/{REJECTED}")
    return _warehouse(lake, delivered_lines(parsed), root)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivery changed which figure of the yearly city report.

    Only deliveries that came since the last run are read; the sums of the others are
    stored. The report itself is kept in `yearly_report`.
    """
    lake = Lake(spark, data_dir)
    sums = revisions.updated_sums(lake.delivered_files(), lake.table_path("delivery_sums"))
    log = write_table(revisions.report_revisions(sums, lake.stations()), lake.table_path("report_revisions"))
    write_table(revisions.current_report(log), lake.table_path("yearly_report"))
    return log
