"""The station-count estimate against an exact count over the same rows."""

import os

from pyspark.sql import functions as F

from hazelake.functions import year_of
from hazelake.jobs.reports import active_stations_approx
from hazelake.plans import models as m
from hazelake.sources import Lake


def test_active_stations_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lake = Lake(spark, data_dir)
    staged = m.staged_readings(lake.raw_lines())
    enriched = m.enriched_readings(m.fact_readings(m.long_readings(staged)), lake.stations())
    exact = enriched.groupBy("city", year_of("datetime").alias("year")).agg(
        F.count_distinct("station_code").alias("exact")
    )
    estimate = active_stations_approx(spark, data_dir)
    joined = exact.join(
        estimate, [exact.city.eqNullSafe(estimate.city), exact.year.eqNullSafe(estimate.year)],
        "full_outer",
    ).collect()
    assert len(joined) == exact.count() == estimate.count()
    for row in joined:
        assert row.exact is not None and row.n_stations is not None
        if row.exact <= 10:
            assert row.n_stations == row.exact
        else:
            assert abs(row.n_stations - row.exact) <= 0.05 * row.exact
