"""Physical plans: one scan of the readings, a broadcast station join,
pruned month folders and partial aggregation before the shuffle."""

import contextlib
import io
import os
import re

from hazelake.jobs import _warehouse as w
from hazelake.plans import warehouse
from hazelake.plans.curated import curated_readings
from hazelake.plans.incremental import merge_fact_by_file
from hazelake.plans import models as m
from hazelake.plans import reports as r
from hazelake.pollutants import RAW_COLUMNS
from hazelake.sources import Lake


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_long_form_scans_once(spark, data_root):
    lake = Lake(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(m.long_readings(m.staged_readings(lake.raw_lines())))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert "Expand" in plan


def test_enriched_join_is_broadcast(spark, data_root):
    lake = Lake(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(m.publish_model_views(spark, lake.raw_lines(), lake.stations()))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_report_aggregates_before_join(spark, data_root):
    lake = Lake(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(r.report_trend(m.staged_readings(lake.raw_lines()), lake.stations()))
    assert "partial_sum" in plan and "partial_count" in plan
    # The station join sits between the per-station and the per-city aggregate.
    assert plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")


def test_year_slice_prunes_months(spark, data_root):
    lake = Lake(spark, os.path.join(data_root, "sf0.001"))
    w.ensure_warehouse(lake)
    plan = _plan(w.stored_fact(lake, 2010, 2023))
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "ReadSchema: struct<station_code:string,datetime:timestamp,parameter:string,value:double,unit:string>" in plan


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "TASK_LINES", 100)
    lines = spark.range(5000).selectExpr("'DL1' AS station_code", "timestamp_seconds(1600000000 + id * 3600) AS datetime")
    sizes = warehouse.lines_by_month(lines).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 50 and max(sizes) <= 300


def test_curated_readings_shuffle_lines_only(spark, data_root):
    lake = Lake(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(curated_readings(w.staged_lines(lake), lake.stations())).partition("\n(1)")[0]
    # Printed from the result down: below the unpivoting, one exchange of lines, and above it none.
    assert "Exchange" not in plan[: plan.index("Generate")]
    assert plan[plan.index("Generate") : plan.index("BroadcastExchange")].count("Exchange") == 1


def test_merge_splits_a_large_month(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "TASK_LINES", 20)
    # Made-up lines of one file and month.
    text = {"source_file": "'aqi_data/1-DL1.csv'", "From_Date": "date_format(timestamp_seconds(1600000000 + id * 60), 'yyyy-MM-dd HH:mm:ss')"}
    raw = spark.range(400).selectExpr(*(f"{text.get(c, 'string(id)')} AS {c}" for c in RAW_COLUMNS))
    uploads = spark.createDataFrame([], "source_path string, upload_id long, batch_id long, status string, uploaded_at timestamp")
    assert merge_fact_by_file(raw, uploads, scratch).count() == 2400
    # Staged by one task for 20 lines, however many partitions other shuffles have.
    assert len(spark.read.parquet(f"{scratch}/staging/step=0").inputFiles()) >= 15
