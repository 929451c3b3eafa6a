"""Copying export files to the lake folder."""

import os
from pathlib import Path

import pytest

from hazelake.jobs.diagnostics import land_files
from hazelake.jobs.models import warehouse_stations_build
from hazelake.sources import Lake, register_csv_table, scan_raw_csv
from hazelake.sources.landing import _landed, _uri, land


def test_latest_file_of_a_name_wins(spark, scratch):
    source, target = Path(scratch, "in"), Path(scratch, "lake")
    for folder, name, text, age in [("b", "1-DL 1+2%.csv", "old", 100), ("a", "1-DL 1+2%.csv", "new", 50), ("a", "2.csv", "x", 0)]:
        file = source / folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (1_700_000_000 - age,) * 2)
    log = land(spark, str(source), str(target), f"{scratch}/log")
    assert log.count() == 3
    assert {p.name: p.read_text() for p in target.iterdir()} == {"1-DL 1+2%.csv": "new", "2.csv": "x"}


def test_empty_folder_lands_nothing(spark, scratch):
    Path(scratch, "in").mkdir()
    assert land(spark, f"{scratch}/in", f"{scratch}/lake", f"{scratch}/log").count() == 0


def test_locations():
    assert _uri("/a b/c.csv") == "file:///a%20b/c.csv"
    assert _uri("file:/a/c.csv") == _uri("file:///a/c.csv") == "file:///a/c.csv"
    assert _uri("s3a://lake/x y.csv") == "s3://lake/x%20y.csv"


def test_job_lands_the_files_that_exist(spark, scratch):
    # Made-up upload log: two uploads of one name, one file that is gone, one failed attempt.
    log = [
        (1, 1, "/old/1+2-DL1.csv", "success", "2020-01-01 00:00:00"),
        (2, 2, "/new/1+2-DL1.csv", "success", "2020-01-02 00:00:00"),
        (3, 2, "/new/3-DL3.csv", "success", "2020-01-02 00:00:00"),
        (4, 2, "/new/4-DL4.csv", "failed", "2020-01-02 00:00:00"),
    ]
    uploads = spark.createDataFrame(log, "upload_id long, batch_id long, source_path string, status string, at string")
    uploads = uploads.selectExpr("*", "'' as target_path", "to_timestamp(at) as uploaded_at").drop("at")
    uploads.write.parquet(f"{scratch}/data/aq_uploads.parquet")
    for folder, text in [("old", "h\nold\n"), ("new", "h\nnew\n")]:
        Path(scratch, "sent", folder).mkdir(parents=True)
        Path(scratch, "sent", folder, "1+2-DL1.csv").write_text(text)
    Path(scratch, "sent/new/4-DL4.csv").write_text("h\n")
    manifest = land_files(spark, f"{scratch}/data", f"{scratch}/sent")
    assert {r["landed_path"]: (r["upload_id"], r["n_uploads"]) for r in manifest.collect()} == {
        "aqi_data/1+2-DL1.csv": (2, 2),
        "aqi_data/3-DL3.csv": (3, 1),
    }
    lake = Lake(spark, f"{scratch}/data")
    statuses = lambda: {r["landed_path"]: r["status"] for r in spark.read.parquet(lake.table_path("landing_log")).collect()}
    assert statuses() == {"aqi_data/1+2-DL1.csv": "copied", "aqi_data/3-DL3.csv": "missing"}
    landed = scan_raw_csv(spark, lake.table_path("aqi_data")).collect()
    assert [(Path(r["source_file"]).name, r["h"]) for r in landed] == [("1+2-DL1.csv", "new")]
    land_files(spark, f"{scratch}/data", f"{scratch}/sent")
    assert statuses()["aqi_data/1+2-DL1.csv"] == "current"


def test_forbidden_files_are_told_apart(scratch):
    open_folder, shut_folder = Path(scratch, "open"), Path(scratch, "shut")
    for folder in (open_folder, shut_folder):
        folder.mkdir()
        (folder / "1.csv").write_text("h\n")
    (open_folder / "locked.csv").write_text("h\n")
    (open_folder / "locked.csv").chmod(0)
    shut_folder.chmod(0)
    Path(scratch).chmod(0o777)
    user = os.geteuid()
    if user == 0:  # root may read everything
        os.seteuid(65534)
    try:
        landed = [_landed(f"{scratch}/{name}", f"{scratch}/lake/x.csv") for name in ("shut/1.csv", "open/locked.csv", "open/2.csv", "open/1.csv")]
    finally:
        os.seteuid(user)
    assert landed == [("unreadable", None), ("unreadable", None), ("missing", None), ("copied", 2)]


def test_malformed_station_files_leave_the_stored_stations(spark, scratch):
    metadata = Path(scratch, "metadata")
    metadata.mkdir()
    header = "file_name,city,state,agency,station name,latitude,longitude\n"
    (metadata / "a.csv").write_text(header + "DL1,Delhi,DL,X,Site,28.5,77.1\n")
    stored = lambda: [tuple(r) for r in warehouse_stations_build(spark, scratch, str(metadata)).collect()]
    assert stored() == [("DL1", "Delhi", "DL", "X", "Site", 28.5, 77.1)]
    assert "station_name" in spark.table("stations_ext").columns
    (metadata / "b.csv").write_text(header + "DL2,Delhi\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        stored()
    kept = spark.read.parquet(Lake(spark, scratch).table_path("stations_info"))
    assert [r["file_name"] for r in kept.collect()] == ["DL1"]


def test_permanent_tables_outlive_their_session(spark, scratch):
    Path(scratch, "files").mkdir()
    Path(scratch, "files/1.csv").write_text("From Date,CO (mg/m3)\n2020-01-01 00:00:00,1\n")
    register_csv_table(spark, "landed_exports", f"{scratch}/files", permanent=True)
    other = spark.newSession()
    assert other.table("landed_exports").select("CO__mg_m3_").first()[0] == "1"
    other.sql("DROP TABLE landed_exports")
    assert Path(scratch, "files/1.csv").exists()
