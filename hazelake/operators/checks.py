"""Declarative data checks that report failures instead of stopping a build.

A `not_null` check fails on each row whose column is NULL (NaN is a value);
a `unique` check fails on each distinct non-NULL value held by more than one
row. All not-null checks of one table share a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CheckSpec:
    """Checks declared on one table."""

    table_name: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


def not_null_failures(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, check_name, failures."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)]
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(columns)
    ]
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*entries)),
    ).select("table_name", "column_name", F.lit("not_null").alias("check_name"), "failures")


def unique_failures(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values of `column` that more
    than one row holds."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        "failures",
    )


def run_checks(tables: Sequence[tuple[CheckSpec, DataFrame]]) -> DataFrame:
    """All declared checks as rows of table_name, column_name, check_name,
    failures, passed. Failing checks are reported, never raised."""
    parts: list[DataFrame] = []
    for spec, df in tables:
        if spec.not_null:
            parts.append(not_null_failures(df, spec.table_name, spec.not_null))
        for column in spec.unique:
            parts.append(unique_failures(df, spec.table_name, column))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("passed", F.col("failures") == 0)
