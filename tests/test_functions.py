import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hazelake.functions import (
    aqi_band,
    band_level,
    landing_path,
    parse_timestamp,
    reading_value,
    round_half_away,
    station_code,
)
from hazelake.operators.aggregates import exact_hundredths_mean_half_even


def test_station_code(spark):
    paths = [
        ("aqi_data/1734-KA107.csv", "KA107"),
        ("aqi_data/DL112_2016.csv", None),
        ("aqi_data/12-tg101.csv", None),
        ("aqi_data/archive/9-MH001.csv", "MH001"),
        ("aqi_data/5-WB107.csv.part", "WB107"),
        ("f=1-ST7.csv/part-0.csv", "ST7"),
    ]
    df = spark.createDataFrame([(p,) for p, _ in paths], "p string")
    got = [r[0] for r in df.select(station_code("p")).collect()]
    assert got == [c for _, c in paths]


def test_reading_value(spark):
    texts = ["12.5", "-1", "999.99", "1e3", "NaN", "NA", "None", "", None, "1d", " 5", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(reading_value("t")).collect()]
    assert got[:4] == [12.5, -1.0, 999.99, 1000.0]
    assert math.isnan(got[4])
    assert got[5:11] == [None] * 6
    assert got[11] == 0.5


def test_parse_timestamp_strict(spark):
    ok = spark.createDataFrame([("2019-01-01 23:00:00",), (None,)], "t string")
    got = [r[0] for r in ok.select(parse_timestamp("t")).collect()]
    assert got == [dt.datetime(2019, 1, 1, 23, 0), None]
    bad = spark.createDataFrame([("01-07-2016 10:00",)], "t string")
    with pytest.raises(Exception, match="unparsable timestamp"):
        bad.select(parse_timestamp("t")).collect()


def test_bands_and_levels(spark):
    values = [-1.0, 50.0, 50.004, 100.0, 200.0, 200.01, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bands = [r[0] for r in df.select(aqi_band("v")).collect()]
    assert bands == ["Good", "Good", "Moderate", "Moderate", "Poor", "Very Poor", "Very Poor",
                     "Very Poor"]
    labelled = [r[0] for r in df.select(aqi_band("v", null_label="No data")).collect()]
    assert labelled[-2:] == ["Very Poor", "No data"]
    levels = [r[0] for r in df.select(band_level(aqi_band("v"))).collect()]
    assert levels == [1, 1, 2, 2, 3, 4, 4, 4]


def test_round_half_away(spark):
    df = spark.createDataFrame([(10.075,), (2.5 / 100 + 0.1,), (-1.005,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(round_half_away("v")).collect()]
    assert got[0] == 10.08
    assert got[2] == -1.01
    assert math.isnan(got[3])


def test_exact_mean_half_even(spark):
    groups = [
        (1, 0.01), (1, 0.02),  # mean 0.015 -> 0.02 (2 is even)
        (2, 0.02), (2, 0.03),  # mean 0.025 -> 0.02
        (3, None), (3, None),  # all NULL -> NULL
        (4, 1.0), (4, float("nan")),  # NaN wins
        (5, -0.01), (5, -0.02),  # -0.015 -> -0.02
    ]
    df = spark.createDataFrame(groups, "g int, v double")
    got = {
        r[0]: r[1]
        for r in df.groupBy("g").agg(exact_hundredths_mean_half_even(F.col("v"))).collect()
    }
    assert got[1] == 0.02 and got[2] == 0.02 and got[3] is None
    assert math.isnan(got[4])
    assert got[5] == -0.02


def test_landing_path(spark):
    df = spark.createDataFrame([("/data/sub/7-DL001.csv",)], "p string")
    assert df.select(landing_path("p")).first()[0] == "aqi_data/7-DL001.csv"
