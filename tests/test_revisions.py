"""Report revisions against reports built anew after every delivery, and files of differing layouts."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from hazelake.jobs import deliveries as jobs
from hazelake.plans import revisions
from hazelake.pollutants import POLLUTANTS
from hazelake.sources import Lake
from hazelake.sources.deliveries import csv_records, delivered_lines, harmonised_deliveries

HEADER = "From Date,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),SO2 (ug/m3),CO (mg/m3),Ozone (ug/m3),Remarks"
SCHEMA = "delivery_id long, source_file string, content string"
STATIONS = [("DL1", "Delhi"), ("DL1", "Delhi"), ("DL2", "Delhi"), ("MH1", "Mumbai"), ("MH2", None), (None, "Pune")]


def _content(rng):
    """A made-up export file; now and then broken or with an unreadable date."""
    lines = [
        f"{rng.choice(['2019', '2020'])}-01-01 00:00:00,{rng.choice(['1.25', '2.5', '', 'NA', 'NaN', '1e999', '7'])},{rng.randint(0, 3)}"
        for _ in range(rng.randint(0, 3))
    ]
    lines += rng.choice([[], [], [], [',3'], ["01-01-2020 00:00,4"], ['2020-01-01 00:00:00,"cut']])
    return "\n".join([HEADER, *lines])


def _files(rng, n):
    names = ["1-DL1", "2-DL1", "1-DL2", "1-MH1", "1-MH2", "1-XX9", "nocode"]
    rows = [(i, f"aqi_data/{rng.choice(names)}.csv", _content(rng)) for i in range(n)]
    return rows + [(n, rows[3][1], rows[3][2]), (n + 1, rows[3][1], rows[3][2])]


def _report(current):
    """Values of every group of the report over the given files' contents."""
    groups = defaultdict(Counter)
    for name, content in current.items():
        records = csv_records(content)[1:]
        if any(r[0] and r[0][2] == "-" for r in records):
            continue
        code = name.removesuffix(".csv").partition("-")[2]
        for city in [c for s, c in STATIONS if s == code] or [None]:
            for record in records:
                for pollutant, text in zip(POLLUTANTS, record[1:]):
                    if text not in (None, "NA"):
                        groups[city, int(record[0][:4]) if record[0] else None, pollutant.label][repr(float(text))] += 1
    return groups


def _mean(values):
    return sum(float(v) * n for v, n in values.items()) / values.total() if values else None


def _same(a, b):
    return a == b or (a is not None and b is not None and (a != a and b != b or math.isclose(a, b)))


@pytest.mark.parametrize("seed", [1, 2])
def test_revisions_equal_reports_built_anew(spark, scratch, seed):
    rows = _files(random.Random(seed), 40)
    stations = spark.createDataFrame(STATIONS, "file_name string, city string")
    for part in (rows[:17], rows):  # the second run reads only what is new
        sums = revisions.updated_sums(spark.createDataFrame(part, SCHEMA), f"{scratch}/sums")
    assert sums.where("parameter IS NULL").count() == len(rows)
    found = revisions.report_revisions(sums, stations).collect()
    log = {(r["delivery_id"], r["city"], r["year"], r["parameter"]): tuple(r)[4:] for r in found}
    assert len(log) == len(found)
    current, before, expected = {}, {}, {}
    for delivery, name, content in rows:
        if csv_records(content) is not None:
            current[name.removeprefix("aqi_data/")] = content
        after = _report(current)
        for group in {*before, *after}:
            old, new = before.get(group, Counter()), after.get(group, Counter())
            if old != new:
                expected[delivery, *group] = (new.total(), _mean(new), _mean(old))
        before = after
    assert set(log) == set(expected)
    for key, (n, mean, previous) in expected.items():
        assert log[key][0] == n and _same(log[key][1], mean) and _same(log[key][2], previous), key
    final = revisions.current_report(revisions.report_revisions(sums, stations)).collect()
    assert {tuple(r)[:3]: r["n_readings"] for r in final} == {g: v.total() for g, v in before.items() if v}


def test_stopped_runs_are_done_again(spark, scratch):
    rows = _files(random.Random(3), 10)
    deliveries = spark.createDataFrame(rows, SCHEMA)
    once = sorted(map(str, revisions.updated_sums(deliveries, f"{scratch}/a").collect()))
    revisions.updated_sums(deliveries.limit(4), f"{scratch}/b")
    for folder, _, names in os.walk(f"{scratch}/b"):  # as if the run had stopped before its end
        if "/run-" in folder and "_SUCCESS" in names:
            os.rename(f"{folder}/_SUCCESS", f"{folder}/_STOPPED")
    assert sorted(map(str, revisions.updated_sums(deliveries, f"{scratch}/b").collect())) == once


def test_report_equals_the_warehouse_of_the_same_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs.report_revisions(spark, folder)
    report = spark.read.parquet(Lake(spark, folder).table_path("yearly_report"))
    enriched = jobs.warehouse_from_files(spark, folder).where("value IS NOT NULL")
    anew = enriched.groupBy("city", "parameter", enriched.datetime.substr(1, 4).cast("long").alias("year")).agg(
        {"value": "avg", "parameter": "count"}
    )
    expected = {(r[0], r[2], r[1]): (r["count(parameter)"], r["avg(value)"]) for r in anew.collect()}
    found = {(r["city"], r["year"], r["parameter"]): (r["n_readings"], r["avg_value"]) for r in report.collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[k][0] == n and _same(found[k][1], mean) for k, (n, mean) in expected.items())


def test_columns_bind_by_name(spark):
    day = "2020-01-02 03:00:00"
    contents = [  # made-up layouts
        f"{HEADER}\n{day},1,2,3,4,5,6,x",
        f" pm10 (µg/m³) ,Other,FROM DATE,\"PM2.5 (μg/m3) \"\n2,?,02-01-2020 03:00,1\n\n,,,9",
        f"{HEADER}\n{day},1\n2020-13-01 00:00:00,1",
        f"{HEADER},CO (mg/m3)\n{day},1",
        f"{HEADER},Remarks\n{day},1",
        "PM10 (ug/m3)\n1",
        f'{HEADER}\n{day},"1',
        "",
        f"\n{HEADER}\n{day},1",
        f"{HEADER}\n,1\n\"\",1",
    ]
    rows = [(i, f"aqi_data/{i}-DL1.csv", text) for i, text in enumerate(contents)]
    rows += [(20, "aqi_data/0-DL1.csv", "CO (mg/m3)\n1"), (21, "aqi_data/9-DL1.csv.part", HEADER)]
    parsed = harmonised_deliveries(spark.createDataFrame(rows, SCHEMA))
    assert {r["delivery_id"]: r["reason"] for r in parsed.collect()} == {
        0: None, 1: None, 2: "unreadable_date", 3: "repeated_column", 4: None, 5: "no_date_column",
        6: "broken_quotes", 7: "no_date_column", 8: "no_date_column", 9: "unreadable_date", 20: "no_date_column", 21: "not_csv",
    }
    lines = {}
    for row in delivered_lines(parsed).collect():
        lines.setdefault(int(row["source_file"][9]), []).append(tuple(row)[1:])
    assert lines == {
        0: [(day, "1", "2", "3", "4", "5", "6", "x")],
        1: [(day, "1", "2", None, None, None, None, None), (None, "9", None, None, None, None, None, None)],
        4: [(day, "1", None, None, None, None, None, None)],
    }


def test_harmonised_warehouse_has_the_plain_one_in_it(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plain = jobs.warehouse_from_files(spark, folder).cache()
    harmonised = jobs.harmonised_warehouse_build(spark, folder)
    assert harmonised.columns == plain.columns and harmonised.count() > plain.count()
    assert harmonised.where("datetime < timestamp'%s'" % datetime(1990, 1, 1)).isEmpty()
