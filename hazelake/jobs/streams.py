"""Streaming jobs: each runs its stream over everything available, from its
checkpoint, and returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake import streaming as st
from hazelake.sources import Lake
from hazelake.sources.tables import RAW_TABLE, UPLOADS_TABLE


def _paths(lake: Lake, name: str) -> tuple[str, str]:
    base = lake.table_path(f"streams/{name}")
    return f"{base}/table", f"{base}/checkpoint"


def stream_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    table, checkpoint = _paths(lake, "landing_manifest")
    uploads = st.stream_table(spark, lake.stream_path(UPLOADS_TABLE))
    st.run_available(st.start_landing_manifest(uploads, table, checkpoint))
    return spark.read.parquet(table)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    table, checkpoint = _paths(lake, "fact_append")
    raw = st.stream_table(spark, lake.stream_path(RAW_TABLE))
    st.run_available(st.start_fact_append(raw, table, checkpoint))
    return spark.read.parquet(table)


def stream_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    table, checkpoint = _paths(lake, "yearly_city_means")
    raw = st.stream_table(spark, lake.stream_path(RAW_TABLE))
    st.run_available(st.start_yearly_means(raw, lake.stations(), table, checkpoint))
    return spark.read.parquet(table)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    table, checkpoint = _paths(lake, "not_null_totals")
    raw = st.stream_table(spark, lake.stream_path(RAW_TABLE))
    st.run_available(st.start_quality_counts(raw, lake.stations(), table, checkpoint))
    return spark.read.parquet(table).select(
        "table_name", "column_name", "check_name", F.col("failures"), "passed"
    )
