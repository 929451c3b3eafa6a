"""Yearly pollution of a city as if its station network had never changed.

Stations open in cleaner or dirtier places than the ones before them, which moves a
city's plain yearly mean though the air is the same. Fitting one level for each station
and one for each year separates the two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRENDS = (
    "city string, parameter string, year long, base_year long, n_stations long, n_days long, "
    "avg_value double, adjusted_avg double"
)


def station_years(curated: DataFrame) -> DataFrame:
    """Mean reading and number of days with readings of each station, pollutant and year."""
    days = (
        curated.where("city IS NOT NULL")
        .groupBy("city", "parameter", "station_code", F.to_date("datetime").alias("day"))
        .agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    )
    return days.groupBy("city", "parameter", "station_code", F.year("day").cast("long").alias("year")).agg(
        (F.sum("total") / F.sum("n")).alias("value"), F.count("*").alias("n_days")
    )


def linked_years(days: np.ndarray) -> np.ndarray:
    """For each row (year) of `days`, the first row that shares a station with it, also through further years."""
    reached = (days > 0).astype(float) @ (days > 0).T > 0
    while True:
        further = reached.astype(float) @ reached > 0
        if (further == reached).all():
            return reached.argmax(axis=1)
        reached = further


def adjusted_levels(value: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Each year's level in a network that stays the same; years are rows, stations are columns.

    Station levels are put into the least-squares equations first, which leaves one
    equation for each year. They fix levels up to a constant for each set of linked
    years; it is chosen so that the set keeps its mean.
    """
    of_station, of_year = days.sum(axis=0), days.sum(axis=1)
    station_mean = (value * days).sum(axis=0) / of_station
    equations = np.diag(of_year) - (days / of_station) @ days.T
    level = np.zeros(len(value))
    first = linked_years(days)
    for start in np.unique(first):
        rows = np.flatnonzero(first == start)
        right = (days[rows] * (value[rows] - station_mean)).sum(axis=1)
        if not np.isfinite(right).all():
            level[rows] = np.nan
            continue
        found = np.linalg.lstsq(equations[np.ix_(rows, rows)], right, rcond=None)[0]
        mean = (value[rows] * days[rows]).sum() / of_year[rows].sum()
        level[rows] = found - np.average(found, weights=of_year[rows]) + mean
    return level


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    table = cells.pivot(index="year", columns="station_code", values=["value", "n_days"]).fillna(0.0).sort_index()
    value, days = table["value"].to_numpy(float), table["n_days"].to_numpy(float)
    years = table.index.to_numpy()
    return pd.DataFrame(
        {
            "city": cells["city"].iloc[0],
            "parameter": cells["parameter"].iloc[0],
            "year": years,
            "base_year": years[linked_years(days)],
            "n_stations": (days > 0).sum(axis=1),
            "n_days": days.sum(axis=1).astype(int),
            "avg_value": (value * days).sum(axis=1) / days.sum(axis=1),
            "adjusted_avg": adjusted_levels(value, days),
        }
    )


def like_for_like_trends(cells: DataFrame) -> DataFrame:
    """Plain and adjusted mean of each city, pollutant and year, from `station_years`.

    Only years linked by shared stations compare: they have the same `base_year`, the
    earliest of them. Days with readings are the weights. One task fits one city and
    pollutant, whose size is its stations times years, however many readings they sent.
    Where a mean is infinite, the adjusted means of linked years are NaN.
    """
    return cells.groupBy("city", "parameter").applyInPandas(_fit, TRENDS)
