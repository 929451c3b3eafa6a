"""Every job with reference SQL, compared with DuckDB over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys. Results are compared as multisets; rounded means may differ
by one hundredth where the exact mean is a near-tie.
"""

import os

import pytest

from hazelake.jobs import dashboard, diagnostics, models, reports, streams
from hazelake.plans import catalog, incremental, landing, quality, warehouse
from hazelake.plans import dashboard as dashboard_plan
from hazelake.plans import models as models_plan
from hazelake.plans import reports as reports_plan
from tests.compare import diff, duck_rows

TABLES = ["aq_raw_readings", "aq_stations", "aq_uploads", "aq_dashboard_views"]

CASES = {
    "raw_readings_scan": (models.raw_readings_scan, models_plan.RAW_READINGS_SCAN_SQL),
    "staged_readings": (models.staged_readings, models_plan.STAGED_READINGS_SQL),
    "long_readings": (models.long_readings, models_plan.LONG_READINGS_SQL),
    "fact_readings": (models.fact_readings, models_plan.FACT_READINGS_SQL),
    "dim_stations": (models.dim_stations, models_plan.DIM_STATIONS_SQL),
    "enriched_readings": (models.enriched_readings, models_plan.ENRICHED_READINGS_SQL),
    "warehouse_fact_build": (models.warehouse_fact_build, warehouse.WAREHOUSE_FACT_SQL),
    "warehouse_stations_build": (models.warehouse_stations_build, warehouse.WAREHOUSE_STATIONS_SQL),
    "warehouse_refresh": (models.warehouse_refresh, warehouse.WAREHOUSE_ENRICHED_SQL),
    "fact_year_slice": (models.fact_year_slice, warehouse.FACT_YEAR_SLICE_SQL),
    "fact_month_profile": (models.fact_month_profile, warehouse.FACT_MONTH_PROFILE_SQL),
    "quality_report": (models.quality_report, quality.QUALITY_REPORT_SQL),
    "model_refresh": (models.model_refresh, quality.QUALITY_REPORT_SQL),
    "report_trend": (reports.report_trend, reports_plan.REPORT_TREND_SQL),
    "report_summary": (reports.report_summary, reports_plan.REPORT_SUMMARY_SQL),
    "report_category": (reports.report_category, reports_plan.REPORT_CATEGORY_SQL),
    "report_yearly": (reports.report_yearly, reports_plan.REPORT_YEARLY_SQL),
    "report_cities": (reports.report_cities, reports_plan.REPORT_CITIES_SQL),
    "report_city_trend": (reports.report_city_trend, reports_plan.REPORT_CITY_TREND_SQL),
    "report_metro_trend": (reports.report_metro_trend, reports_plan.REPORT_METRO_TREND_SQL),
    "report_monthly": (reports.report_monthly, reports_plan.REPORT_MONTHLY_SQL),
    "reading_band_counts": (reports.reading_band_counts, reports_plan.READING_BAND_COUNTS_SQL),
    "dashboard_base": (dashboard.dashboard_base, dashboard_plan.DASHBOARD_BASE_SQL),
    "dashboard_options": (dashboard.dashboard_options, dashboard_plan.DASHBOARD_OPTIONS_SQL),
    "dashboard_selection": (dashboard.dashboard_selection, dashboard_plan.DASHBOARD_SELECTION_SQL),
    "dashboard_series": (dashboard.dashboard_series, dashboard_plan.DASHBOARD_SERIES_SQL),
    "dashboard_heatmap": (dashboard.dashboard_heatmap, dashboard_plan.DASHBOARD_HEATMAP_SQL),
    "heatmap_grid": (dashboard.heatmap_grid, dashboard_plan.HEATMAP_GRID_SQL),
    "dashboard_kpis": (dashboard.dashboard_kpis, dashboard_plan.DASHBOARD_KPIS_SQL),
    "dashboard_empty_views": (
        dashboard.dashboard_empty_views,
        dashboard_plan.DASHBOARD_EMPTY_VIEWS_SQL,
    ),
    "dashboard_refresh": (dashboard.dashboard_refresh, dashboard_plan.DASHBOARD_KPIS_SQL),
    "station_file_catalog": (diagnostics.station_file_catalog, catalog.STATION_FILE_CATALOG_SQL),
    "raw_row_issues": (diagnostics.raw_row_issues, catalog.RAW_ROW_ISSUES_SQL),
    "station_coverage": (diagnostics.station_coverage, catalog.STATION_COVERAGE_SQL),
    "duplicate_readings_report": (
        diagnostics.duplicate_readings_report,
        catalog.DUPLICATE_READINGS_REPORT_SQL,
    ),
    "duplicate_files": (diagnostics.duplicate_files, catalog.DUPLICATE_FILES_SQL),
    "duplicate_station_codes": (
        diagnostics.duplicate_station_codes,
        quality.DUPLICATE_STATION_CODES_SQL,
    ),
    "unmatched_station_readings": (
        diagnostics.unmatched_station_readings,
        quality.UNMATCHED_STATION_READINGS_SQL,
    ),
    "idle_stations": (diagnostics.idle_stations, quality.IDLE_STATIONS_SQL),
    "land_files": (diagnostics.land_files, landing.LAND_FILES_SQL),
    "land_files_resume": (diagnostics.land_files_resume, landing.LAND_FILES_SQL),
    "upload_failures": (diagnostics.upload_failures, landing.UPLOAD_FAILURES_SQL),
    "fact_merge_by_file": (diagnostics.fact_merge_by_file, incremental.FACT_MERGE_BY_FILE_SQL),
    "stream_landing_manifest": (streams.stream_landing_manifest, landing.LAND_FILES_SQL),
    "stream_yearly_means": (streams.stream_yearly_means, reports_plan.REPORT_YEARLY_SQL),
    "stream_quality_counts": (streams.stream_quality_counts, quality.STREAM_QUALITY_COUNTS_SQL),
}

# The copy with odd rows (nulls, repeated rows and keys) runs every job but
# the lineage gap: there the two lineages compute one mean twice, and the
# SQL engine's own float noise can split a near-tie that this library
# settles identically on both sides.
ODD = [name for name in sorted(CASES) if name != "lineage_gap_report"]


def _check(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = [tuple(row) for row in df.collect()]
    cols, expected = duck_rows(sql, data_dir, TABLES)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    rounded = {i for i, c in enumerate(df.columns) if c == "avg_value"}
    assert diff(got, expected, rounded) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_scale(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)
