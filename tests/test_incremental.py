"""Stops and restarts of the incremental and streaming jobs, and the copy
finder against a brute-force comparison."""

import datetime
import itertools
import os
from collections import Counter

import pytest

from hazelake import streaming as st
from hazelake.plans import catalog, incremental
from hazelake.plans.incremental import Interrupted, merge_fact_by_file, resume_landing
from hazelake.plans.landing import landing_manifest
from hazelake.plans.warehouse import warehouse_fact
from hazelake.pollutants import RAW_COLUMNS
from hazelake.sources import Lake


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def lake(spark, data_root):
    return Lake(spark, os.path.join(data_root, "sf0.001"))


def test_landing_resumes_after_any_run(spark, lake, scratch):
    runs = os.path.join(scratch, "runs")
    batches = [r[0] for r in lake.uploads().select("batch_id").distinct().orderBy("batch_id").collect()]
    for stop in (1, 2, 5):
        before = len(os.listdir(runs)) if os.path.exists(runs) else 0
        with pytest.raises(Interrupted):
            resume_landing(lake.uploads(), runs, max_commits=stop)
        landed = [r[0] for r in spark.read.parquet(runs).select("batch_id").distinct().orderBy("batch_id").collect()]
        assert landed == batches[: before + stop]
    result = resume_landing(lake.uploads(), runs)
    assert _same(result, landing_manifest(lake.uploads()))
    assert _same(resume_landing(lake.uploads(), runs), result)


# Made-up lines and uploads of a lake that changes between merges.
_UPLOAD = "upload_id long, batch_id long, source_path string, target_path string, status string, uploaded_at timestamp"


def _lines(spark, files):
    rows = [(name, f"{month} 00:00:00", value, *[None] * 6) for name, lines in files.items() for month, value in lines]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def _uploads(spark, attempts):
    rows = [(i, batch, f"/data/{f}", f"aqi_data/{f}", "success", day) for i, batch, f, day in attempts]
    return spark.createDataFrame(
        [(*r[:5], datetime.datetime(2020, 1, r[5])) for r in rows], _UPLOAD
    )


def test_merge_follows_every_later_landing(spark, scratch):
    root = os.path.join(scratch, "merge")
    a, b, c, d = (f"aqi_data/{n}-DL00{n}.csv" for n in range(1, 5))
    files = {a: [("2019-01-01", "1"), ("2019-02-01", "2")], b: [("2019-02-01", "3")]}
    attempts = [(1, 1, "1-DL001.csv", 5)]  # b is placed by hand

    def merged():
        lines = _lines(spark, files)
        found = merge_fact_by_file(lines, _uploads(spark, attempts), root)
        assert _same(found, warehouse_fact(lines, with_source=True))
        return found.count()

    assert merged() == merged() == 18
    files[c] = [("2019-03-01", "4")]  # a new file
    attempts.append((2, 2, "3-DL003.csv", 9))
    assert merged() == 24
    files[a] = [("2019-04-01", "7")]  # landed again with other lines, leaving January empty
    attempts.append((3, 3, "1-DL001.csv", 12))
    assert merged() == 18
    files[d] = [("2019-03-01", "8")]  # logged late, with an earlier upload time
    attempts.append((4, 2, "4-DL004.csv", 1))
    assert merged() == 24


def test_merge_resumes_between_its_phases(spark, lake, scratch, monkeypatch):
    root = os.path.join(scratch, "merge")

    def stop(*_):
        raise Interrupted("stopped before the months were swapped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_apply_step", stop)
        with pytest.raises(Interrupted):
            merge_fact_by_file(lake.raw_lines(), lake.uploads(), root)
    expected = warehouse_fact(lake.raw_lines(), with_source=True)
    assert _same(merge_fact_by_file(lake.raw_lines(), lake.uploads(), root), expected)


def test_stream_manifest_restart(spark, lake, scratch):
    # Split the log into several files that arrive one per micro-batch,
    # with every row delivered twice.
    incoming = os.path.join(scratch, "incoming")
    uploads = lake.uploads()
    uploads.unionAll(uploads).repartition(4).write.parquet(incoming)
    table, checkpoint = os.path.join(scratch, "manifest"), os.path.join(scratch, "ck")
    first = st.start_landing_manifest(
        st.stream_table(spark, incoming, max_files_per_trigger=1), table, checkpoint,
        available_now=False,
    )
    first.processAllAvailable()
    first.stop()
    more = os.path.join(incoming, "late")
    uploads.limit(20).write.parquet(more)
    second = st.start_landing_manifest(
        st.stream_table(spark, incoming + "/*", max_files_per_trigger=2), table, checkpoint
    )
    st.run_available(second)
    assert _same(spark.read.parquet(table), landing_manifest(uploads))


def test_fact_append_exactly_once(spark, lake, scratch):
    incoming = os.path.join(scratch, "lines")
    lake.raw_lines().repartition(3).write.parquet(incoming)
    table, checkpoint = os.path.join(scratch, "fact"), os.path.join(scratch, "ck")
    for _ in range(2):  # the second run restarts from the checkpoint
        st.run_available(
            st.start_fact_append(
                st.stream_table(spark, incoming, max_files_per_trigger=1), table, checkpoint
            )
        )
    from hazelake.plans.models import fact_readings, long_readings, staged_readings

    expected = fact_readings(long_readings(staged_readings(lake.raw_lines())))
    assert _same(spark.read.parquet(table), expected)


def test_duplicate_files_brute_force(spark):
    # Made-up lines: a and b are copies in another order, c repeats a line
    # that a holds once, d differs only by a NULL, e is a copy of a too.
    line1 = ("2019-01-01 00:00:00", "1", None, "3", "4", "5", "6", None)
    line2 = ("2019-01-01 01:00:00", "1", "2", "3", "4", "5", "6", "x,y")
    line3 = ("2019-01-01 01:00:00", "1", "2", "3", "4", "5", None, "x,y")
    files = {
        "a.csv": [line1, line2],
        "b.csv": [line2, line1],
        "c.csv": [line1, line1, line2],
        "d.csv": [line1, line3],
        "e.csv": [line1, line2],
        "f.csv": [line1, line1],
        "g.csv": [line1, line1],
    }
    rows = [(name, *line) for name, lines in files.items() for line in lines]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {(r.source_file, r.copy_file, r.n_lines) for r in catalog.duplicate_files(raw).collect()}
    expected = {
        (x, y, len(files[x]))
        for x, y in itertools.combinations(sorted(files), 2)
        if Counter(files[x]) == Counter(files[y])
    }
    assert got == expected


def test_register_csv_table(spark, scratch):
    folder = os.path.join(scratch, "meta")
    os.makedirs(folder)
    with open(os.path.join(folder, "s.csv"), "w") as f:
        f.write("file_name,city\nDL001,Delhi\n")
    from hazelake.sources import register_csv_table

    table = register_csv_table(spark, "stations_ext_test", folder, strict=True)
    assert [tuple(r) for r in table.collect()] == [("DL001", "Delhi")]
    assert spark.table("stations_ext_test").count() == 1
