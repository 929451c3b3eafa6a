"""Partial aggregates of readings, taken before the station join.

Reports average readings per city, period and pollutant. Averaging is
decomposable (a sum and a count), so readings are first reduced to one row
per station code and period; only those rows meet the station table and
the final shuffle. The join multiplies a station's sums and counts alike
when its code has several metadata rows, so means equal those over the
row-by-row join, and the hot-station skew disappears in the map-side
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazelake.operators.joins import join_stations
from hazelake.pollutants import POLLUTANTS, Pollutant


# Readings are added up as whole millionths, which no order of rows can change.
# What a reading has beyond six decimals, and readings of a million or more, are
# added up as floating-point numbers beside them.
MILLION = 1_000_000


def _millionths(value: Column) -> Column:
    fits = F.abs(value) < MILLION
    return F.when(fits, F.rint(value * MILLION).cast("bigint")).when(value.isNotNull(), F.lit(0).cast("bigint"))


def exact_sums(value: Column, name: str) -> list[Column]:
    """Aggregates that `exact_mean` needs: n_`name`, m_`name` (millionths) and r_`name` (the rest).
    NULLs are skipped; NaN counts and poisons the rest."""
    millionths = _millionths(value)
    return [
        F.count(value).alias(f"n_{name}"),
        F.sum(millionths).alias(f"m_{name}"),
        F.sum(value - millionths / MILLION).alias(f"r_{name}"),
    ]


def exact_mean(n: Column, millionths: Column, rest: Column) -> Column:
    """The mean behind summed `exact_sums`, NULL when there is nothing to average.

    Whole part and remainder are divided apart, so a mean that is a whole number
    or a half-hundredth comes out as just that, whatever the number of readings.
    """
    whole = F.when(n > 0, n * MILLION)
    return F.call_function("div", millionths, whole) + (millionths % whole).cast("double") / whole + rest / F.when(n > 0, n)


def reading_sums(
    staged: DataFrame,
    keys: Sequence[Column],
    pollutants: Sequence[Pollutant] = POLLUTANTS,
) -> DataFrame:
    """Per `keys`: lines, and per pollutant the `exact_sums` of its readings."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for p in pollutants:
        aggs += exact_sums(F.col(p.column), p.column)
    return staged.groupBy(*keys).agg(*aggs)


def reading_partials(
    staged: DataFrame,
    by: Sequence[Column],
    pollutants: Sequence[Pollutant] = POLLUTANTS,
) -> DataFrame:
    """`reading_sums` per station code and `by` keys."""
    return reading_sums(staged, [F.col("station_code"), *by], pollutants)


def unpivot_partials(
    partials: DataFrame,
    keys: Sequence[str],
    pollutants: Sequence[Pollutant] = POLLUTANTS,
) -> DataFrame:
    """Wide partials to one row per key and pollutant:
    keys, parameter, n_rows, n_values, millionths, rest."""
    entries = [
        F.struct(
            F.lit(p.label).alias("parameter"),
            F.col(f"n_{p.column}").alias("n_values"),
            F.col(f"m_{p.column}").alias("millionths"),
            F.col(f"r_{p.column}").alias("rest"),
        )
        for p in pollutants
    ]
    return partials.select(
        *[F.col(k) for k in keys],
        F.col("n_rows"),
        F.inline(F.array(*entries)),
    )


def city_means(
    long_partials: DataFrame,
    stations: DataFrame,
    period: Sequence[str],
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Mean reading per city, `period` keys and parameter.

    `long_partials` comes from `unpivot_partials` keyed by station_code and
    `period`. With `keep_empty`, groups whose readings are all missing stay
    with a NULL mean (the stored-table lineage); otherwise only groups with
    at least one reading exist (the model lineage, which drops missing
    readings before the join). Returns city, period..., parameter,
    avg_value, n_values, n_rows.
    """
    joined = join_stations(long_partials, stations, columns=("city",))
    grouped = joined.groupBy("city", *period, "parameter").agg(
        F.sum("n_values").alias("n_values"),
        F.sum(F.col("millionths").cast("decimal(28,0)")).alias("millionths"),
        F.sum("rest").alias("rest"),
        F.sum("n_rows").alias("n_rows"),
    )
    if not keep_empty:
        grouped = grouped.where(F.col("n_values") > 0)
    return grouped.select(
        "city",
        *period,
        "parameter",
        exact_mean(F.col("n_values"), F.col("millionths"), F.col("rest")).alias("avg_value"),
        "n_values",
        "n_rows",
    )


def exact_hundredths_mean_half_even(value: Column) -> Column:
    """Aggregate: mean of values that are exact hundredths, rounded to two
    decimals with halves to even; NULLs skipped, NULL when none remain, NaN
    when any value is NaN.

    The mean is computed on whole hundredths in integer arithmetic, so it
    does not depend on the order in which rows are added up.
    """
    is_nan = F.isnan(value)
    cents = F.when(~is_nan, F.round(value * 100).cast("bigint"))
    total = F.sum(cents)
    n = F.count(cents)
    remainder = F.pmod(total, n)
    quotient = ((total - remainder) / n).cast("bigint")
    twice = remainder * 2
    rounded = (
        F.when(twice > n, quotient + 1)
        .when(twice < n, quotient)
        .otherwise(quotient + F.pmod(quotient, F.lit(2)))
    )
    return (
        F.when(F.max(is_nan.cast("int")) == 1, F.lit(float("nan")))
        .when(n > 0, rounded / 100.0)
    )
