"""The fact-to-station join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_stations(
    fact: DataFrame,
    stations: DataFrame,
    *,
    key: str = "station_code",
    columns: Sequence[str] = ("city", "state", "agency"),
) -> DataFrame:
    """Left outer join of facts to station rows on `key` = `file_name`.

    Codes compare exactly (case and white space matter). A code with two
    station rows doubles its facts; an unknown or NULL code keeps its facts
    with NULL station columns. Spark picks the join by the station table's
    size: a small one is broadcast, so the fact is not shuffled; with a larger
    one, adaptive execution splits hot station codes.
    """
    side = stations.select(F.col("file_name").alias("_station_key"), *[F.col(c) for c in columns])
    joined = fact.join(side, fact[key] == side["_station_key"], "left")
    return joined.drop("_station_key")
