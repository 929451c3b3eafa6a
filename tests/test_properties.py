"""Laws of the pipeline on random small inputs.

Lines, codes and readings are generated (made up for the test): readings
include NULL, NaN, junk text, negatives and the 999.99 ceiling; station
codes include ones without metadata and ones with two metadata rows.
"""

import math

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from hazelake.operators import join_stations
from hazelake.plans import models as m
from hazelake.plans import reports as r
from hazelake.plans import warehouse as wh
from hazelake.pollutants import POLLUTANTS, RAW_COLUMNS

CODES = ["DL001", "MH001", "KA001", "XX999"]
READINGS = st.one_of(
    st.none(),
    st.sampled_from(["NA", "None", "", "NaN", "-1", "999.99", "0"]),
    st.integers(min_value=0, max_value=400).map(lambda v: f"{v / 4}"),
)
LINE = st.tuples(
    st.sampled_from([f"aqi_data/1-{c}.csv" for c in CODES] + ["aqi_data/DL002.csv"]),
    st.sampled_from(["2015-06-01 10:00:00", "2016-01-01 00:00:00", "2016-12-31 23:00:00", None]),
    *[READINGS for _ in POLLUTANTS],
    st.just(None),
)
STATIONS = [
    ("DL001", "Delhi", "Delhi", "A"),
    ("MH001", "Mumbai", "Maharashtra", "B"),
    ("MH001", "Mumbai", "Maharashtra", "B2"),
    ("KA001", None, "Karnataka", "C"),
]

# Every example runs Spark jobs, so examples are few and failures are not
# shrunk.
SETTINGS = settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def _raw(spark, lines):
    return spark.createDataFrame(lines, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def _stations(spark):
    return spark.createDataFrame(STATIONS, "file_name string, city string, state string, agency string")


def _brute_yearly_means(lines):
    """Join every reading to every matching station row, then average
    (a NaN reading makes its group's mean NaN)."""
    groups = {}
    for line in lines:
        path, when = line[0], line[1]
        code = path.rsplit("-", 1)[1][:-4] if "-" in path else None
        year = int(when[:4]) if when else None
        matches = [s for s in STATIONS if s[0] == code] or [(None, None, None, None)]
        for p, text in zip(POLLUTANTS, line[2:8]):
            if text is None or text in ("NA", "None", ""):
                continue
            for s in matches:
                groups.setdefault((s[1], year, p.label), []).append(float(text))
    return {k: sum(v) / len(v) for k, v in groups.items()}


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25))
def test_long_and_fact_laws(spark, lines):
    raw = _raw(spark, lines)
    staged = m.staged_readings(raw)
    long = m.long_readings(staged)
    assert long.count() == 6 * len(lines)
    stored = wh.warehouse_fact(raw)
    model = m.fact_readings(long)
    expected = stored.where("value IS NOT NULL").drop("unit")
    assert model.exceptAll(expected).count() == 0 and expected.exceptAll(model).count() == 0
    unique = _stations(spark).dropDuplicates(["file_name"])
    assert join_stations(stored, unique).count() == stored.count()


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25))
def test_yearly_means_match_row_by_row_join(spark, lines):
    got = {
        (row.city, row.year, row.parameter): row.avg_value
        for row in r.report_yearly(m.staged_readings(_raw(spark, lines)), _stations(spark)).collect()
    }
    expected = _brute_yearly_means(lines)
    assert set(got) == set(expected)
    for key, value in expected.items():
        if math.isnan(value):
            assert math.isnan(got[key])
        else:
            assert got[key] == pytest.approx(value, rel=1e-12, abs=1e-12)
