"""The whole pipeline over a handful of hand-written export files.

The files are made up for the test: one with a quoted line break, a long
and a short line, a junk number and band edges; one covering both ends of
the year range; one station without metadata; and one file name without a
station code.
"""

import os

import pytest
from pyspark.sql import functions as F

from hazelake.operators import join_stations
from hazelake.plans import dashboard as d
from hazelake.plans import models as m
from hazelake.plans import quality as q
from hazelake.plans import reports as r
from hazelake.plans import warehouse as wh
from hazelake.pollutants import METRO_CITIES
from hazelake.sources import scan_raw_csv, scan_stations_csv

HEADER = "From Date,Note,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),SO2 (ug/m3),CO (mg/m3),Ozone (ug/m3)\n"
FILES = {
    "aqi_data/1-DL001.csv": HEADER
    + "2019-01-01 00:00:00,,250,200,50,10,1,\n"
    + '2019-02-01 00:00:00,"two\nlines",151,200,50.008,NA,2,,surplus\n'
    + "2009-12-31 23:00:00,,100\n",
    "aqi_data/2-MH001.csv": HEADER
    + "2010-01-01 00:00:00,,40,100,20,5,0.5,30\n"
    + "2023-12-31 23:00:00,,60,120,,,,\n"
    + "2024-01-01 00:00:00,,70,,,,,\n",
    "aqi_data/3-XX999.csv": HEADER + "2019-01-01 00:00:00,,10,,,,,\n",
    "aqi_data/DL002.csv": HEADER + "2019-01-01 00:00:00,,30,,,,,\n",
    "aqi_data/9-DL001.csv.part": HEADER + "2019-01-01 00:00:00,,999,,,,,\n",
    "metadata/stations.csv": "file_name,city,state,agency\n"
    + "DL001,Delhi,Delhi,Agency A\n"
    + "MH001,Mumbai,Maharashtra,Agency B\n"
    + "RJ001,Jaipur,,Agency C\n",
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, text in FILES.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    raw = scan_raw_csv(spark, str(root / "aqi_data"))
    stations = scan_stations_csv(spark, str(root / "metadata"))
    return raw, stations, root


def test_scan(golden):
    raw, stations, _ = golden
    assert raw.count() == 8
    assert "PM2_5__ug_m3_" in raw.columns and "source_file" in raw.columns
    note = raw.where(F.col("PM2_5__ug_m3_") == "151").first()
    assert note["Note"] == "two\nlines" and note["Ozone__ug_m3_"] is None
    short = raw.where(F.col("From_Date").startswith("2009")).first()
    assert short["PM10__ug_m3_"] is None
    assert stations.count() == 3


def test_model_lineage(golden):
    raw, stations, _ = golden
    staged = m.staged_readings(raw)
    assert m.long_readings(staged).count() == 48
    assert m.fact_readings(m.long_readings(staged)).count() == 21
    summary = {(x.city, x.parameter): x.avg_value for x in r.report_summary(staged, stations).collect()}
    assert len(summary) == 12
    assert summary[(None, "PM2.5")] == 20.0 and summary[("Delhi", "PM2.5")] == 167.0
    assert r.report_trend(staged, stations).count() == 16
    assert r.report_yearly(staged, stations).count() == 16
    assert r.report_cities(staged, stations).count() == 9
    assert r.report_city_trend(staged, stations).count() == 9
    metro = r.report_metro_trend(staged, stations).collect()
    assert len(metro) == 13
    no2 = [x for x in metro if x.city == "Delhi" and x.parameter == "NO2"][0]
    assert (no2.avg_value, no2.aqi_category) == (50.0, "Moderate")


def test_trend_order(golden):
    raw, stations, _ = golden
    rows = r.report_trend(m.staged_readings(raw), stations).collect()
    keys = [(x.city is not None, x.city or "", x.year or 0, x.parameter) for x in rows]
    assert keys == sorted(keys)


def test_dashboard(golden):
    raw, stations, _ = golden
    enriched = join_stations(wh.warehouse_fact(raw), stations)
    base = d.dashboard_base(enriched)
    cells = {(x.city, x.year, x.parameter): (x.avg_value, x.aqi_category) for x in base.collect()}
    assert len(cells) == 18 <= d.base_row_bound(METRO_CITIES, 2010, 2023) == 672
    assert cells[("Delhi", 2019, "Ozone")] == (None, "Very Poor")
    assert cells[("Delhi", 2019, "PM2.5")] == (200.5, "Very Poor")
    assert cells[("Mumbai", 2023, "CO")] == (None, "Very Poor")
    options = d.dashboard_options(base).where("dimension = 'parameter' AND is_default")
    assert sorted(x.option for x in options.collect()) == ["CO", "NO2"]
    spark = raw.sparkSession
    views = spark.createDataFrame(
        [(1, ["Delhi", "Mumbai"], ["PM2.5", "PM10", "NO2", "SO2", "CO", "Ozone"], 2010, 2023),
         (2, [], ["CO"], 2010, 2023),
         (3, ["delhi"], ["CO"], 2010, 2023)],
        "view_id long, cities array<string>, parameters array<string>, year_from int, year_to int",
    )
    selection = d.dashboard_selection(base, views)
    kpi = d.dashboard_kpis(selection).collect()
    assert [(x.view_id, x.n_cities, x.n_parameters, x.avg_value) for x in kpi] == [(1, 2, 6, 64.42)]
    heat = {(x.city, x.year): x.aqi_category for x in d.dashboard_heatmap(selection).collect()}
    assert heat == {("Delhi", 2019): "Good", ("Mumbai", 2010): "Good", ("Mumbai", 2023): "Very Poor"}
    empty = {x.view_id: x.is_empty for x in d.dashboard_empty_views(views, selection).collect()}
    assert empty == {1: False, 2: True, 3: True}


def test_quality_report(golden):
    raw, stations, _ = golden
    fact = wh.warehouse_fact(raw)
    enriched = join_stations(fact, stations)
    got = {
        (x.table_name, x.column_name, x.check_name): x.failures
        for x in q.quality_report(stations, fact, stations, enriched).collect()
    }
    assert len(got) == 14
    failing = {k: v for k, v in got.items() if v}
    assert failing == {
        ("aqi_fact", "station_code", "not_null"): 6,
        ("aqi_fact", "value", "not_null"): 27,
        ("aqi_enriched", "station_code", "not_null"): 6,
        ("aqi_enriched", "city", "not_null"): 12,
        ("aqi_enriched", "value", "not_null"): 27,
        ("stations_info", "state", "not_null"): 1,
    }


def test_stored_fact_round_trip(golden, scratch):
    raw, stations, _ = golden
    spark = raw.sparkSession
    path = os.path.join(scratch, "aqi_fact")
    wh.build_fact(raw, path)
    wh.build_fact(raw, path)  # a rebuild replaces, never appends
    stored = wh.read_fact(spark, path)
    assert stored.count() == 48
    lazy = wh.warehouse_fact(raw)
    assert stored.exceptAll(lazy).count() == 0 and lazy.exceptAll(stored).count() == 0
    sliced = wh.read_fact(spark, path, 2010, 2023)
    assert sliced.count() == 36
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_malformed_inputs_fail(spark, scratch):
    bad_date = os.path.join(scratch, "dates")
    os.makedirs(bad_date)
    with open(os.path.join(bad_date, "1-DL001.csv"), "w") as f:
        f.write(HEADER + "01-07-2016 10:00,,1,1,1,1,1,1\n")
    with pytest.raises(Exception, match="unparsable timestamp"):
        m.staged_readings(scan_raw_csv(spark, bad_date)).collect()
    jagged = os.path.join(scratch, "stations")
    os.makedirs(jagged)
    with open(os.path.join(jagged, "s.csv"), "w") as f:
        f.write("file_name,city,state,agency\nDL001,Delhi\n")
    with pytest.raises(Exception):
        scan_stations_csv(spark, jagged).select("file_name").collect()


def test_reordered_header_rejected(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    os.makedirs(folder)
    with open(os.path.join(folder, "1-DL001.csv"), "w") as f:
        f.write(HEADER + "2019-01-01 00:00:00,,1,2,3,4,5,6\n")
    swapped = HEADER.replace("PM2.5 (ug/m3),PM10 (ug/m3)", "PM10 (ug/m3),PM2.5 (ug/m3)")
    with open(os.path.join(folder, "2-DL001.csv"), "w") as f:
        f.write(swapped + "2019-01-01 00:00:00,,1,2,3,4,5,6\n")
    assert scan_raw_csv(spark, folder).count() == 2  # positional binding by default
    with pytest.raises(Exception):
        scan_raw_csv(spark, folder, enforce_header=True).collect()
