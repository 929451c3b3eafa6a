"""Dashboard jobs: the base from the stored enriched table, and the
per-view datasets derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazelake.jobs import _warehouse as stored
from hazelake.plans import dashboard as dashboard_plan
from hazelake.pollutants import FIRST_YEAR, LAST_YEAR
from hazelake.sources import Lake


def _base(lake: Lake) -> DataFrame:
    stored.ensure_warehouse(lake)
    return dashboard_plan.dashboard_base(stored.stored_enriched(lake, FIRST_YEAR, LAST_YEAR))


def _stored_base(lake: Lake) -> DataFrame:
    """The base computed once per warehouse build and kept as a table for
    the per-view jobs."""
    return stored.derived_table(lake, "dashboard_base", _base)


def _selection(lake: Lake) -> DataFrame:
    return dashboard_plan.dashboard_selection(_stored_base(lake), lake.dashboard_views())


def dashboard_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_base(Lake(spark, data_dir)).orderBy("city", "year")


def dashboard_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_plan.dashboard_options(_stored_base(Lake(spark, data_dir)))


def dashboard_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selection(Lake(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_plan.dashboard_kpis(_selection(Lake(spark, data_dir)))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_plan.dashboard_series(_selection(Lake(spark, data_dir)))


def dashboard_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_plan.dashboard_heatmap(_selection(Lake(spark, data_dir)))


def heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_plan.heatmap_grid(dashboard_plan.dashboard_heatmap(_selection(Lake(spark, data_dir))))


def dashboard_empty_views(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return dashboard_plan.dashboard_empty_views(lake.dashboard_views(), _selection(lake))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard dataset for all saved views, from one base; writes
    options, selection, series, heatmap and empty-view tables and returns
    the KPIs."""
    lake = Lake(spark, data_dir)
    base = _stored_base(lake)
    views = lake.dashboard_views()
    stored.write_table(dashboard_plan.dashboard_options(base), lake.table_path("dashboard_options"))
    selection = stored.write_table(
        dashboard_plan.dashboard_selection(base, views), lake.table_path("dashboard_selection")
    )
    stored.write_table(dashboard_plan.dashboard_series(selection), lake.table_path("dashboard_series"))
    heatmap = stored.write_table(dashboard_plan.dashboard_heatmap(selection), lake.table_path("dashboard_heatmap"))
    stored.write_table(dashboard_plan.heatmap_grid(heatmap), lake.table_path("heatmap_grid"))
    stored.write_table(
        dashboard_plan.dashboard_empty_views(views, selection), lake.table_path("dashboard_empty_views")
    )
    return stored.write_table(dashboard_plan.dashboard_kpis(selection), lake.table_path("dashboard_kpis"))
