"""Means that don't depend on the order of readings, and the bands and comparisons drawn from them."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hazelake.operators.aggregates import exact_mean, exact_sums
from hazelake.plans import dashboard, models, reports
from hazelake.pollutants import POLLUTANTS

STATIONS = "file_name string, city string, state string, agency string"


def mean(values):
    return values.agg(*exact_sums(F.col("v"), "v")).select(exact_mean(F.col("n_v"), F.col("m_v"), F.col("r_v"))).first()[0]


def test_means_are_exact_in_any_order(spark):
    rng = random.Random(1)
    values = [rng.randint(-100, 99_999) / 100 for _ in range(5000)]
    exact = float(sum(Decimal(str(v)) for v in values) / len(values))
    for parts in (1, 7):
        rng.shuffle(values)
        assert mean(spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)) == exact


@pytest.mark.parametrize(
    "values, expected",
    [([], None), ([None], None), ([None, 0.1, 0.2, 0.3], 0.2), ([1e300, 1.0], 5e299), ([1e-9, 3e-9], 2e-9), ([-0.5, -0.25], -0.375)],
)
def test_odd_values(spark, values, expected):
    assert mean(spark.createDataFrame([(v,) for v in values], "v double")) == pytest.approx(expected)


def test_nan_and_infinite_readings(spark):
    assert str(mean(spark.createDataFrame([(float("nan"),), (1.0,)], "v double"))) == "nan"
    assert mean(spark.createDataFrame([(float("inf"),), (1.0,)], "v double")) == float("inf")


def _lines(spark, readings):
    columns = ", ".join(f"{p.column} double" for p in POLLUTANTS)
    rows = [(code, datetime(2019, 1, 1, i % 24), value, *[None] * 5) for i, (code, value) in enumerate(readings)]
    return spark.createDataFrame(rows, f"station_code string, datetime timestamp, {columns}")


def test_bands_follow_the_unrounded_mean(spark):
    # 0.1 + 0.2 + ... is inexact in floating point; these readings average 50 exactly.
    exactly = [("A", v) for tenth in range(1, 1000, 2) for v in (tenth / 10, 100 - tenth / 10)]
    above = [("B", 50.0), ("B", 50.0000000002)]
    stations = spark.createDataFrame([("A", "Delhi", "", ""), ("B", "Pune", "", "")], STATIONS)
    staged = _lines(spark, exactly + above)
    expected = {"Delhi": (50.0, "Good"), "Pune": (50.0, "Moderate")}
    trend = reports.report_trend(staged, stations).collect()
    assert {r["city"]: (r["avg_value"], r["aqi_category"]) for r in trend} == expected
    enriched = models.enriched_readings(models.fact_readings(models.long_readings(staged)), stations)
    base = dashboard.dashboard_base(enriched).collect()
    assert {r["city"]: (r["avg_value"], r["aqi_category"]) for r in base} == expected


def test_gap_report_lists_only_what_differs(spark):
    schema = "city string, year long, parameter string, avg_value double, aqi_category string"
    nan = float("nan")
    stored = [
        ("Delhi", 2019, "CO", 1.0, "Good"),
        ("Delhi", 2019, "NO2", None, "Very Poor"),
        ("Delhi", 2019, "SO2", nan, "Very Poor"),
        ("Delhi", 2020, "CO", 1.0, "Good"),
        ("Delhi", 2021, "CO", 50.0, "Good"),
    ]
    model = [
        ("Delhi", 2019, "CO", 1.0, "Good"),
        ("Delhi", 2019, "SO2", nan, "Very Poor"),
        ("Delhi", 2020, "CO", 2.0, "Good"),
        ("Delhi", 2021, "CO", 50.0, "Moderate"),
        (None, 2019, "CO", 3.0, "Good"),
    ]
    found = reports.lineage_gap_report(spark.createDataFrame(stored, schema), spark.createDataFrame(model, schema))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("Delhi", 2019, "NO2", None, "Very Poor", None, None),
        ("Delhi", 2020, "CO", 1.0, "Good", 2.0, "Good"),
        ("Delhi", 2021, "CO", 50.0, "Good", 50.0, "Moderate"),
        (None, 2019, "CO", None, None, 3.0, "Good"),
    ]
