"""Wide readings (one column per pollutant) to long form (one row each)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazelake.pollutants import POLLUTANTS, Pollutant


def unit_of(parameter: Column, pollutants: Sequence[Pollutant] = POLLUTANTS) -> Column:
    """Unit of a pollutant label."""
    expr = None
    for p in pollutants:
        expr = (F.when if expr is None else expr.when)(parameter == p.label, F.lit(p.unit))
    return expr


def unpivot_readings(
    staged: DataFrame,
    ids: Sequence[str] = ("station_code", "datetime"),
    *,
    with_unit: bool = False,
    pollutants: Sequence[Pollutant] = POLLUTANTS,
) -> DataFrame:
    """One row per input row and pollutant, NULL readings kept.

    Uses a single `Expand` over one scan, instead of one scan per pollutant
    as a six-way UNION ALL would. Passing a subset of `pollutants` prunes the
    other reading columns from the scan.
    """
    labelled = staged.select(
        *[F.col(c) for c in ids],
        *[F.col(p.column).alias(p.label) for p in pollutants],
    )
    long = labelled.unpivot(
        list(ids),
        [F.col(f"`{p.label}`") for p in pollutants],
        "parameter",
        "value",
    )
    if with_unit:
        long = long.withColumn("unit", unit_of(F.col("parameter"), pollutants))
    return long
