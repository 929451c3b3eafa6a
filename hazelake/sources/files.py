"""Scans over the CSV files as they arrive from the stations.

Export files bind columns by position after skipping their header line,
allow quoted line breaks, pad short lines with NULL and drop surplus
fields. Station metadata files are read strictly: a malformed line fails
the job. Every column is read as text; typing happens in staging.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ILLEGAL = re.compile(r"[^A-Za-z0-9_]")


def file_path() -> Column:
    """Path of the file that a row was read from. Spark escapes it, but for `+`."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def sanitize_header(names: list[str]) -> list[str]:
    """Column names from a header: each illegal character becomes `_`.

    'PM2.5 (ug/m3)' becomes 'PM2_5__ug_m3_'. Two headers that collapse to the
    same name are rejected rather than silently shadowing each other.
    """
    cleaned = [_ILLEGAL.sub("_", n) for n in names]
    seen: set[str] = set()
    for original, name in zip(names, cleaned):
        if name in seen:
            raise ValueError(f"header {original!r} collides with another column as {name!r}")
        seen.add(name)
    return cleaned


def scan_raw_csv(
    spark: SparkSession,
    path: str,
    *,
    glob: str = "*.csv",
    enforce_header: bool = False,
) -> DataFrame:
    """Lenient scan of export files under `path`, recursively.

    Returns the sanitised header columns as strings plus `source_file`, the
    path of the file each line came from. Only files matching `glob` are
    read, so unfinished uploads such as `*.csv.part` are skipped. With
    `enforce_header`, a file whose header differs from the first file's
    fails the scan instead of binding its columns by position.

    Files are read with `multiLine`, so each file is one split: parallelism
    comes from the number of files, which suits exports of one station-year.
    """
    reader = spark.read.options(
        header=True,
        multiLine=True,
        escape='"',
        mode="PERMISSIVE",
        pathGlobFilter=glob,
        recursiveFileLookup=True,
        enforceSchema=not enforce_header,
    )
    df = reader.csv(path)
    names = sanitize_header(df.columns)
    renamed = df.toDF(*names)
    return renamed.select(
        file_path().alias("source_file"),
        *[F.col(n) for n in names],
    )


def scan_stations_csv(spark: SparkSession, path: str, *, glob: str = "*.csv") -> DataFrame:
    """Strict scan of station metadata files: any malformed line is an error.

    Column pruning is switched off so that a jagged line fails even when a
    query reads only some of the columns.
    """
    df = spark.read.options(
        header=True,
        escape='"',
        mode="FAILFAST",
        columnPruning=False,
        pathGlobFilter=glob,
        recursiveFileLookup=True,
    ).csv(path)
    return df.toDF(*sanitize_header(df.columns))


def register_external(df: DataFrame, name: str) -> DataFrame:
    """Publish `df` under `name` without copying any data, and read it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_csv_table(
    spark: SparkSession,
    name: str,
    path: str,
    *,
    strict: bool = False,
    glob: str = "*.csv",
    permanent: bool = False,
) -> DataFrame:
    """Register (or replace) `name` as a table over the CSV files under
    `path`, without copying them, and return it read by name.

    Columns have the sanitised names of the header. Lenient by default, as export
    files are; `strict` fails on a malformed line, as metadata files should. A
    `permanent` table stands in the session's catalog, where later sessions find it;
    dropping it leaves the files alone. The file path of each line is not visible
    through such a table; use `scan_raw_csv` where it is needed.
    """
    options = {
        "header": "true",
        "escape": '"',
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "multiLine": str(not strict).lower(),
        "columnPruning": str(not strict).lower(),
        "pathGlobFilter": glob,
        "recursiveFileLookup": "true",
    }
    names = sanitize_header(spark.read.options(**options).csv(path).columns)
    columns = ", ".join(f"`{column}` STRING" for column in names)
    if not permanent:
        options["path"] = path
    listed = ", ".join("{} '{}'".format(key, value.replace("'", "\\'")) for key, value in options.items())
    if permanent:
        quoted = path.replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.sql(f"CREATE TABLE `{name}` ({columns}) USING csv OPTIONS ({listed}) LOCATION '{quoted}'")
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({columns}) USING csv OPTIONS ({listed})")
    return spark.table(name)
