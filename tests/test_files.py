"""File-level operators: landing copies and header checks, on files the
test writes itself (made-up export content)."""

import os

from pyspark.sql import functions as F

from hazelake.functions import reading_value
from hazelake.sources import scan_raw_csv
from hazelake.sources.headers import accepted_lines, validate_deliveries, validate_headers
from hazelake.sources.landing import land

HEADER = "From Date,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),SO2 (ug/m3),CO (mg/m3),Ozone (ug/m3),Remarks\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_land_copies_and_later_copy_wins(spark, scratch):
    src, dst = os.path.join(scratch, "local"), os.path.join(scratch, "lake", "aqi_data")
    _write(os.path.join(src, "1-DL001.csv"), HEADER + "2019-01-01 00:00:00,1,2,3,4,5,6,\n")
    _write(os.path.join(src, "a", "2-MH001.csv"), HEADER + "old\n")
    _write(os.path.join(src, "b", "2-MH001.csv"), HEADER + "new\n")
    _write(os.path.join(src, "3-KA001.csv.part"), HEADER)
    log = land(spark, src, dst, os.path.join(scratch, "copies"))
    assert log.count() == 3
    assert sorted(os.listdir(dst)) == ["1-DL001.csv", "2-MH001.csv"]
    with open(os.path.join(dst, "2-MH001.csv")) as f:
        assert f.read().endswith("new\n")
    raw = scan_raw_csv(spark, dst)
    assert raw.count() == 2


def test_land_empty_folder(spark, scratch):
    src = os.path.join(scratch, "empty")
    os.makedirs(src)
    log = land(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "copies"))
    assert log.count() == 0


def test_header_validation(spark, scratch):
    folder = os.path.join(scratch, "exports")
    line = "2019-01-01 00:00:00,1,2,3,4,5,6,\n"
    _write(os.path.join(folder, "1-DL001.csv"), HEADER + line * 3)
    swapped = HEADER.replace("PM2.5 (ug/m3),PM10 (ug/m3)", "PM10 (ug/m3),PM2.5 (ug/m3)")
    _write(os.path.join(folder, "2-DL001.csv"), swapped + line)
    renamed = HEADER.replace("Ozone (ug/m3)", "O3 (ug/m3)")
    _write(os.path.join(folder, "sub", "3-DL001.csv"), renamed + line)
    checked = validate_headers(spark, folder)
    status = {os.path.basename(r.source_file): r.status for r in checked.collect()}
    assert status == {"1-DL001.csv": "ok", "2-DL001.csv": "order_differs",
                      "3-DL001.csv": "names_differ"}
    raw = scan_raw_csv(spark, folder)
    kept = accepted_lines(raw, checked)
    assert kept.count() == 3
    assert kept.where(F.col("source_file").endswith("1-DL001.csv")).count() == 3


def test_lenient_csv_table_and_client_fetch(spark, scratch):
    from hazelake.plans.dashboard import fetch_result, is_empty
    from hazelake.sources import register_csv_table

    folder = os.path.join(scratch, "lenient")
    # A short line is padded with NULL, a surplus field is dropped.
    _write(os.path.join(folder, "1-DL001.csv"), HEADER + "2019-01-01 00:00:00,1\n"
           + "2019-01-01 01:00:00,1,2,3,4,5,6,,extra\n")
    table = register_csv_table(spark, "aqi_ext_test", folder)
    assert table.count() == 2
    assert is_empty(table.where("1 = 0")) and not is_empty(table)
    frame = fetch_result(table.select("From_Date").orderBy("From_Date"))
    assert list(frame["From_Date"]) == ["2019-01-01 00:00:00", "2019-01-01 01:00:00"]


def test_delivered_headers(spark):
    header = "From Date,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),SO2 (ug/m3),CO (mg/m3),Ozone (ug/m3),Remarks"
    swapped = header.replace("PM2.5", "x").replace("PM10", "PM2.5").replace("x", "PM10")
    contents = [header + "\r\n2019", "\ufeff" + header, '"' + header.replace(",", '","') + '"\n', swapped, "", header.lower()]
    rows = [(i, "aqi_data/1-DL001.csv", text) for i, text in enumerate(contents)]  # made-up deliveries
    found = validate_deliveries(spark.createDataFrame(rows, "delivery_id long, source_file string, content string"))
    assert [r["status"] for r in found.orderBy("delivery_id").collect()] == [
        "ok", "ok", "ok", "order_differs", "names_differ", "names_differ",
    ]


def test_readings_with_a_line_break_are_no_numbers(spark):
    values = spark.createDataFrame([("12.5",), ("12.5\n",), ("NaN\n",)], "v string").select(reading_value("v"))
    assert [r[0] for r in values.collect()] == [12.5, None, None]
