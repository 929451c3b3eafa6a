"""Stored intermediate tables follow their inputs: when an input file
changes, the next job rebuilds what was derived from it."""

import os

from pyspark.sql import functions as F

from hazelake.jobs import dashboard, reports
from hazelake.jobs import _warehouse as w
from hazelake.sources import Lake


def _copy_inputs(spark, source_dir, target_dir, raw_filter=None):
    for name in ("aq_raw_readings", "aq_stations", "aq_uploads", "aq_dashboard_views"):
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        if name == "aq_raw_readings" and raw_filter is not None:
            df = df.where(raw_filter)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(target_dir, f"{name}.parquet"))


def test_reports_follow_changed_inputs(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    inputs = os.path.join(scratch, "inputs")
    _copy_inputs(spark, source, inputs)
    before = reports.report_summary(spark, inputs).count()
    cities_before = {r.option for r in dashboard.dashboard_options(spark, inputs).collect()
                     if r.dimension == "city"}
    # Keep only the lines of Delhi's stations: fewer cities must show up.
    _copy_inputs(spark, source, inputs, F.col("source_file").contains("-DL"))
    after = {r.city for r in reports.report_summary(spark, inputs).collect()}
    assert after <= {"Delhi", None} and before > len(after)
    cities_after = {r.option for r in dashboard.dashboard_options(spark, inputs).collect()
                    if r.dimension == "city"}
    assert cities_after == {"Delhi"} and len(cities_before) > 1


def test_stopped_build_is_rebuilt(spark, data_root, scratch):
    inputs = os.path.join(scratch, "inputs")
    _copy_inputs(spark, os.path.join(data_root, "sf0.001"), inputs)
    lake = Lake(spark, inputs)
    w.ensure_warehouse(lake)
    rows = w.stored_enriched(lake).count()
    # A build that stopped after clearing its marker is not trusted.
    w._store_signature(lake, w._SIGNATURE, "")
    assert w._stored_signature(lake, w._SIGNATURE) == ""
    w.ensure_warehouse(lake)
    assert w._stored_signature(lake, w._SIGNATURE) == w.input_signature(lake)
    assert w.stored_enriched(lake).count() == rows


def test_refreshes_are_repeatable(spark, data_root, scratch):
    from hazelake.jobs import models

    inputs = os.path.join(scratch, "inputs")
    _copy_inputs(spark, os.path.join(data_root, "sf0.001"), inputs)
    lake = Lake(spark, inputs)
    models.warehouse_refresh(spark, inputs)
    tables = [w.FACT, w.STATIONS_INFO, w.ENRICHED, w.MANIFEST, w.QUALITY]
    first = {t: [tuple(r) for r in spark.read.parquet(lake.table_path(t)).collect()] for t in tables}
    models.warehouse_refresh(spark, inputs)
    for t in tables:
        again = [tuple(r) for r in spark.read.parquet(lake.table_path(t)).collect()]
        assert sorted(map(repr, again)) == sorted(map(repr, first[t])), t
    checks = sorted(map(repr, models.model_refresh(spark, inputs).collect()))
    seed = [tuple(r) for r in spark.read.parquet(lake.table_path("example_seed")).collect()]
    assert sorted(map(repr, models.model_refresh(spark, inputs).collect())) == checks
    assert sorted(map(repr, seed)) == ["(1,)", "(None,)"]
    assert spark.read.parquet(lake.table_path("example_filtered")).collect()[0].id == 1


def test_file_landing_during_a_build_is_included_next(spark, data_root, scratch, monkeypatch):
    inputs = os.path.join(scratch, "inputs")
    source = os.path.join(data_root, "sf0.001")
    _copy_inputs(spark, source, inputs, F.col("source_file").contains("-DL"))
    lake = Lake(spark, inputs)
    build = w.wh.build_stations

    def land_meanwhile(*args):
        others = spark.read.parquet(f"{source}/aq_raw_readings.parquet").where(~F.col("source_file").contains("-DL"))
        others.write.mode("append").parquet(f"{inputs}/aq_raw_readings.parquet")
        return build(*args)

    with monkeypatch.context() as patch:
        patch.setattr(w.wh, "build_stations", land_meanwhile)
        w.build_warehouse(lake)
    w.ensure_warehouse(lake)
    assert w.stored_fact(lake).count() == 6 * lake.raw_lines().count()
