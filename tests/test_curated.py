"""Readings counted once, cleaned stations, spells and trends, compared with SQL and small cases."""

import os

import pytest

from hazelake.jobs import curated as jobs
from hazelake.plans import air_quality_index
from hazelake.plans import curated as plan
from tests.compare import diff, duck_rows

CASES = {
    "clean_stations": (jobs.clean_stations, plan.CLEAN_STATIONS_SQL),
    "curated_readings_build": (jobs.curated_readings_build, plan.CURATED_READINGS_SQL),
    "pollution_episodes": (jobs.pollution_episodes, plan.POLLUTION_EPISODES_SQL),
    "daily_air_quality_index": (jobs.daily_air_quality_index, air_quality_index.DAILY_AIR_QUALITY_INDEX_SQL),
    "city_trend_slopes": (jobs.city_trend_slopes, plan.CITY_TREND_SLOPES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    df = job(spark, folder)
    columns, expected = duck_rows(sql, folder, ["aq_raw_readings", "aq_stations"])
    assert df.columns == columns
    assert diff([tuple(r) for r in df.collect()], expected) == []


def test_station_rows_that_disagree(spark):
    rows = [
        (" DL1 ", "new DELHI", "Delhi", "A"),
        ("DL1", " New Delhi", None, "B"),
        ("KA1", "bangalore", " ", None),
        ("  ", "Pune", "MH", "A"),
    ]
    stations = spark.createDataFrame(rows, "file_name string, city string, state string, agency string")
    got = {r.file_name: tuple(r)[1:] for r in plan.clean_stations(stations).collect()}
    assert got == {
        "DL1": ("New Delhi", "Delhi", None, True, 2),
        "KA1": ("Bengaluru", None, None, False, 1),
    }


def test_spells_cross_month_ends_and_break_at_gaps(spark):
    days = [("2020-01-31", 201.0), ("2020-02-01", 300.0), ("2020-02-03", 250.0), ("2020-02-04", 200.0)]
    readings = spark.createDataFrame([("Pune", "CO", d, v) for d, v in days], "city string, parameter string, d string, value double")
    got = plan.pollution_episodes(readings.selectExpr("city", "parameter", "timestamp(d) AS datetime", "value"))
    assert sorted((str(r.first_day), str(r.last_day), r.n_days, r.peak_avg) for r in got.collect()) == [
        ("2020-01-31", "2020-02-01", 2, 300.0),
        ("2020-02-03", "2020-02-03", 1, 250.0),
    ]


def test_index_points_ties_and_limits(spark):
    readings = [
        ("A", "S1", "PM2.5", 60.0), ("A", "S1", "PM10", 100.0),  # a tie at 100
        ("B", "S1", "CO", 10.0), ("B", "S1", "CO", 14.0), ("B", "S2", "CO", 1.0),  # stations weigh alike
        ("C", "S1", "SO2", -5.0), ("D", "S1", "NO2", 9000.0), ("E", "S1", "Ozone", 748.0), (None, "S1", "CO", 1.0),
    ]
    frame = spark.createDataFrame(readings, "city string, station_code string, parameter string, value double")
    found = air_quality_index.daily_air_quality_index(frame.selectExpr("*", "timestamp'2020-01-01 05:00:00' AS datetime"))
    assert sorted((r.city, r.aqi, r.main_parameter, r.aqi_category) for r in found.collect()) == [
        ("A", 100.0, "PM10", "Moderate"), ("B", 156.25, "CO", "Poor"), ("C", 0.0, "SO2", "Good"),
        ("D", 500.0, "NO2", "Very Poor"), ("E", 400.0, "Ozone", "Very Poor"),
    ]
