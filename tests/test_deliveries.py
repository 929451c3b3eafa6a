"""Delivered export files: parsing, rejection and the warehouse built from them."""

import os

import pandas as pd
from pyspark.sql import functions as F

from hazelake.jobs import deliveries as jobs
from hazelake.session import configure
from hazelake.sources.deliveries import csv_records, delivered_lines, parsed_deliveries

HEADER = "From Date,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),SO2 (ug/m3),CO (mg/m3),Ozone (ug/m3),Remarks"
DAY = "2020-01-01 00:00:00"


def test_records():
    assert csv_records('a,"b,""\r\nc",\r\n\n"",x"y\rz\n') == [["a", 'b,"\r\nc', None], ["", 'x"y\rz']]
    assert csv_records("") == []
    assert csv_records('a,"b') is None
    assert csv_records('a,"b"c\n') is None
    assert csv_records("a,") == [["a", None]]


def _deliveries(spark):
    # Made-up deliveries, some of them broken on purpose.
    rows = [
        (1, "aqi_data/1-DL1.csv", f"{HEADER}\n{DAY},1\n"),
        (2, "aqi_data/1-DL1.csv", f"\ufeff{HEADER}\r\n{DAY}, 2 ,,NA,5,6,7,\"\",extra\r\n\r\n,9\r\n"),
        (3, "aqi_data/1-DL1.csv", f'{HEADER}\n{DAY},3,,,,,,"cut'),
        (4, "aqi_data/1-DL2.csv", f"{HEADER}\n01-01-2020 00:00,4\n"),
        (5, "aqi_data/1-DL3.csv.part", f"{HEADER}\n{DAY},5\n"),
        (6, "aqi_data/1-DL4.csv", HEADER),
        (7, "aqi_data/1-DL5.csv", ""),
    ]
    return spark.createDataFrame(rows, "delivery_id long, source_file string, content string")


def test_large_deliveries_are_parsed_few_at_a_time(spark):
    at_once = F.pandas_udf(lambda text: pd.Series([len(text)] * len(text)), "long")
    # Made-up texts of 1 MB each.
    texts = configure(spark).range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("content"))
    assert texts.select(at_once("content").alias("n")).agg(F.max("n")).first()[0] <= 5


def test_latest_accepted_delivery_counts(spark):
    parsed = parsed_deliveries(_deliveries(spark))
    assert {r.delivery_id: r.reason for r in parsed.where("reason IS NOT NULL").collect()} == {
        3: "broken_quotes",
        5: "not_csv",
        7: "names_differ",
    }
    assert sorted((tuple(r) for r in delivered_lines(parsed).collect()), key=str) == [
        ("aqi_data/1-DL1.csv", DAY, " 2 ", None, "NA", "5", "6", "7", ""),
        ("aqi_data/1-DL1.csv", None, "9", None, None, None, None, None, None),
        ("aqi_data/1-DL2.csv", "01-01-2020 00:00", "4", None, None, None, None, None, None),
    ]


def test_files_with_unreadable_dates_are_held_back(spark, scratch):
    _deliveries(spark).write.parquet(f"{scratch}/aq_delivered_files.parquet")
    stations = [("DL1", "Delhi", "DL", "A"), ("DL1", "Delhi", "DL", "B")]
    spark.createDataFrame(stations, "file_name string, city string, state string, agency string").write.parquet(
        f"{scratch}/aq_stations.parquet"
    )
    got = jobs.warehouse_from_files(spark, scratch).where("value IS NOT NULL").collect()
    assert sorted((r.station_code, r.parameter, r.value, r.agency) for r in got) == sorted(
        ("DL1", parameter, value, agency)
        for parameter, value in [("SO2", 5.0), ("CO", 6.0), ("Ozone", 7.0), ("PM2.5", 9.0)]
        for agency in "AB"
    )


def test_landed_files_hold_the_delivered_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = jobs.delivered_files_scan(spark, folder)
    kept = lines.join(jobs.undated_files(lines), "source_file", "left_anti")
    expected = kept.drop("Remarks").replace("", None).collect()
    jobs.warehouse_from_files(spark, folder)
    landed = spark.table("aqi_ext").select(*kept.columns).drop("Remarks").collect()
    assert expected and sorted(expected, key=str) == sorted(landed, key=str)
