"""Forecasts and like-for-like means, compared with SQL, a full least-squares fit and small cases."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazelake.jobs import curated as jobs
from hazelake.plans import curated, forecasts, like_for_like
from tests.compare import duck_rows

TABLES = ["aq_raw_readings", "aq_stations"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecasts_equal_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = jobs.city_month_forecasts(spark, folder)
    columns, expected = duck_rows(forecasts.CITY_MONTH_FORECASTS_SQL, folder, TABLES)
    assert found.columns == columns
    rows, expected = ({tuple(r)[:3]: tuple(r)[3:] for r in some} for some in (found.collect(), expected))
    assert rows.keys() == expected.keys()
    for key, (actual, naive, forecast) in rows.items():
        assert (actual is None) == (expected[key][0] is None)
        assert (actual or 0.0, naive, forecast) == pytest.approx((expected[key][0] or 0.0, *expected[key][1:]), rel=1e-9)


def test_forecasts_beat_repeating_the_latest_year(spark, data_root):
    found = jobs.city_month_forecasts(spark, os.path.join(data_root, "sf0.01")).where("actual IS NOT NULL")
    errors = found.groupBy("parameter").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
    )
    rows = errors.where("n >= 500").collect()
    assert rows and all(r.forecast < r.naive for r in rows)


def test_forecasts_ignore_their_own_and_later_years(spark):
    rows = [("A", "CO", y, m, float(10 * m + y - 2000)) for y in (2015, 2016, 2018) for m in (1, 2)]
    rows += [("B", "CO", 2015, 3, float("nan")), ("C", "CO", 2015, 3, float("inf"))]
    monthly = spark.createDataFrame(rows, "city string, parameter string, year int, month_of_year int, actual double")
    changed = monthly.withColumn("actual", F.when(F.col("year") < 2018, F.col("actual")).otherwise(-7.0))

    def early(frame):
        found = forecasts.city_month_forecasts(frame).where("year(month) <= 2018").collect()
        return {(r.city, r.month.year, r.month.month): r.forecast for r in found}

    assert early(monthly) == early(changed)
    assert early(monthly)["A", 2016, 1] == 25.0 and early(monthly)["A", 2017, 1] == pytest.approx(25.5 * (26 / 25.5 + 36 / 35.5) / 2)
    assert early(monthly)["B", 2016, 3] == early(monthly)["C", 2018, 3] == 0.0
    assert forecasts.city_month_forecasts(monthly.where("false")).isEmpty()


def least_squares(cells):
    """Adjusted means by one equation for each cell, for a list of (station, year, value, days)."""
    stations, years = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    group = {y: y for y in years}
    for _ in years:
        for s in stations:
            own = [y for t, y, *_ in cells if t == s]
            least = min(group[y] for y in own)
            group.update({y: least for y in own})
    left = np.zeros((len(cells), len(stations) + len(years)))
    for i, (s, y, _, _) in enumerate(cells):
        left[i, stations.index(s)] = left[i, len(stations) + years.index(y)] = 1
    days = np.array([c[3] for c in cells], float)
    value = np.array([c[2] for c in cells])
    level = np.linalg.lstsq(left * np.sqrt(days)[:, None], value * np.sqrt(days), rcond=None)[0]
    out = {}
    for y in years:
        linked = [i for i, c in enumerate(cells) if group[c[1]] == group[y]]
        of_stations = np.average([level[stations.index(cells[i][0])] for i in linked], weights=days[linked])
        out[y] = (group[y], level[len(stations) + years.index(y)] + of_stations)
    return out


def test_like_for_like_equals_a_full_fit(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cells = like_for_like.station_years(jobs.curated_readings_build(spark, folder)).collect()
    groups = {}
    for c in cells:
        groups.setdefault((c.city, c.parameter), []).append((c.station_code, c.year, c.value, c.n_days))
    found = jobs.like_for_like_trends(spark, folder).collect()
    assert len(found) == len({(c.city, c.parameter, c.year) for c in cells})
    expected = {(*key, year): x for key, group in groups.items() for year, x in least_squares(group).items()}
    for r in found:
        base, adjusted = expected[r.city, r.parameter, r.year]
        assert r.base_year == base and r.adjusted_avg == pytest.approx(adjusted, rel=1e-6, abs=1e-6)


def test_a_dirtier_new_station_moves_the_plain_mean_only(spark):
    rows = [("old", y, 10.0) for y in (2018, 2019, 2020)] + [("new", 2020, 90.0), ("far", 2022, 5.0)]
    readings = spark.createDataFrame([("Pune", "CO", s, f"{y}-05-01", v) for s, y, v in rows], "city string, parameter string, station_code string, d string, value double")
    cells = like_for_like.station_years(readings.selectExpr("*", "timestamp(d) AS datetime"))
    found = {r.year: r for r in like_for_like.like_for_like_trends(cells).collect()}
    assert [found[y].avg_value for y in (2018, 2019, 2020, 2022)] == [10.0, 10.0, 50.0, 5.0]
    assert [found[y].adjusted_avg for y in (2018, 2019, 2020, 2022)] == pytest.approx([30.0, 30.0, 30.0, 5.0])
    assert [found[y].base_year for y in (2018, 2019, 2020, 2022)] == [2018, 2018, 2018, 2022]


def test_no_readings(spark):
    none = spark.createDataFrame([], curated.CURATED_SCHEMA)
    assert like_for_like.like_for_like_trends(like_for_like.station_years(none)).isEmpty()
