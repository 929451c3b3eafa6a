"""Per-file and per-station diagnostics of the landed export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazelake.functions import parse_timestamp, reading_value, station_code
from hazelake.plans.models import LONG_READINGS_SQL, RAW_READINGS_SCAN_SQL, STAGED_READINGS_SQL
from hazelake.pollutants import POLLUTANTS, RAW_COLUMNS

ISSUES = ("no_station_code", "no_datetime", "unparsable_value", "nan_value")


def station_file_catalog(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per landed file: station code, line count, time range and the
    last successful upload whose target is that file."""
    files = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(parse_timestamp("From_Date")).alias("first_datetime"),
        F.max(parse_timestamp("From_Date")).alias("last_datetime"),
    )
    landed = (
        uploads.where(F.col("status") == "success")
        .groupBy("target_path")
        .agg(F.max("uploaded_at").alias("last_uploaded_at"))
    )
    joined = files.join(landed, files["source_file"] == landed["target_path"], "left")
    return joined.select(
        "source_file",
        station_code("source_file").alias("station_code"),
        "n_lines",
        "first_datetime",
        "last_datetime",
        F.col("last_uploaded_at").cast("timestamp").alias("last_uploaded_at"),
    )


def raw_row_issues(raw: DataFrame) -> DataFrame:
    """Unusable lines and cells per file and issue, only counts above zero.

    One aggregation per file counts all four issues at once; the counts are
    then turned into rows.
    """
    cells_unparsable = sum(
        (F.col(p.raw_column).isNotNull() & reading_value(p.raw_column).isNull()).cast("int")
        for p in POLLUTANTS
    )
    cells_nan = sum(
        F.coalesce(F.isnan(reading_value(p.raw_column)), F.lit(False)).cast("int")
        for p in POLLUTANTS
    )
    per_file = raw.groupBy("source_file").agg(
        F.count_if(station_code("source_file").isNull()).cast("bigint").alias("no_station_code"),
        F.count_if(F.col("From_Date").isNull()).cast("bigint").alias("no_datetime"),
        F.sum(cells_unparsable).cast("bigint").alias("unparsable_value"),
        F.sum(cells_nan).cast("bigint").alias("nan_value"),
    )
    entries = [F.struct(F.lit(i).alias("issue"), F.col(i).alias("n")) for i in ISSUES]
    return (
        per_file.select("source_file", F.inline(F.array(*entries)))
        .where(F.col("n") > 0)
    )


def station_coverage(staged: DataFrame) -> DataFrame:
    """Per station code and pollutant: rows, rows with a value, and the time
    span of the rows with a value. One pass over the typed lines."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for p in POLLUTANTS:
        with_value = F.col(p.column).isNotNull()
        aggs += [
            F.count(p.column).alias(f"n_{p.column}"),
            F.min(F.when(with_value, F.col("datetime"))).alias(f"lo_{p.column}"),
            F.max(F.when(with_value, F.col("datetime"))).alias(f"hi_{p.column}"),
        ]
    per_station = staged.groupBy("station_code").agg(*aggs)
    entries = [
        F.struct(
            F.lit(p.label).alias("parameter"),
            F.col(f"n_{p.column}").alias("n_values"),
            F.col(f"lo_{p.column}").alias("first_datetime"),
            F.col(f"hi_{p.column}").alias("last_datetime"),
        )
        for p in POLLUTANTS
    ]
    return per_station.select("station_code", "n_rows", F.inline(F.array(*entries))).select(
        "station_code", "parameter", "n_rows", "n_values", "first_datetime", "last_datetime"
    )


def duplicate_readings_report(staged: DataFrame) -> DataFrame:
    """Station hours reported more than once, and whether the copies differ.

    Lines are clustered once by station and time; both aggregation levels
    (per distinct set of six readings, where grouping treats NULL = NULL
    and NaN = NaN, then per station hour) run inside those partitions, so
    the lines cross the network a single time. Hashing on the time as well
    spreads a high-frequency station over all tasks.
    """
    readings = [p.column for p in POLLUTANTS]
    versions = (
        staged.where(F.col("station_code").isNotNull() & F.col("datetime").isNotNull())
        .repartition("station_code", "datetime")
        .groupBy("station_code", "datetime", *readings)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_hour = versions.groupBy("station_code", "datetime").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_hour.where(F.col("n_rows") > 1).withColumn(
        "conflicting", F.col("n_versions") > 1
    )


def _line_hash(seed: str) -> Column:
    """A 64-bit hash of a line's content (everything but its file path).

    A NULL flag precedes every field, so NULL and empty text, or a NULL in
    different columns, hash differently.
    """
    parts = [F.lit(seed)]
    for c in RAW_COLUMNS:
        if c == "source_file":
            continue
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def duplicate_files(raw: DataFrame) -> DataFrame:
    """Pairs of files whose lines form equal multisets (source_file < copy_file).

    Each file gets a multiset fingerprint: its line count and two sums of
    independent 64-bit line hashes, which do not depend on line order. Only
    files with equal fingerprints are candidates. Candidates are verified
    exactly against the first file of their fingerprint group by comparing
    per-line counts; any that differ (a hash collision) are verified again
    among themselves, so no false pair is reported and none is missed.
    Pairs are emitted only inside verified copy groups, which is the result
    itself.
    """
    content = [c for c in RAW_COLUMNS if c != "source_file"]
    lines = raw.select(
        "source_file",
        *content,
        _line_hash("a").cast("decimal(20,0)").alias("h1"),
        _line_hash("b").cast("decimal(20,0)").alias("h2"),
    )
    # One row per file; kept in memory because the verification rounds and
    # the final pairs all start from it.
    prints = (
        lines.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("h1").alias("s1"),
            F.sum("h2").alias("s2"),
        )
        .cache()
    )
    group_key = ["n_lines", "s1", "s2"]
    pending = prints
    classes = None
    while True:
        same_print = Window.partitionBy(*group_key)
        candidates = (
            pending.withColumn("group_size", F.count(F.lit(1)).over(same_print))
            .where(F.col("group_size") > 1)
            .withColumn("rep", F.min("source_file").over(same_print))
            .drop("group_size")
        )
        mismatched = _differs_from_rep(
            lines, candidates.select("source_file", "rep"), content
        ).cache()
        verified = candidates.join(mismatched, "source_file", "left_anti")
        found = verified.join(
            verified.where(F.col("source_file") != F.col("rep")).select("rep").distinct(),
            "rep",
            "left_semi",
        ).select("rep", "source_file", "n_lines")
        classes = found if classes is None else classes.unionByName(found)
        pending = candidates.join(mismatched, "source_file", "left_semi").drop("rep")
        if pending.isEmpty():
            break
    a = classes.alias("a")
    b = classes.alias("b")
    pairs = a.join(
        b, (F.col("a.rep") == F.col("b.rep")) & (F.col("a.source_file") < F.col("b.source_file"))
    )
    return pairs.select(
        F.col("a.source_file").alias("source_file"),
        F.col("b.source_file").alias("copy_file"),
        F.col("a.n_lines").alias("n_lines"),
    )


def _differs_from_rep(lines: DataFrame, cand: DataFrame, content: list[str]) -> DataFrame:
    """Candidate files (not representatives) whose per-line counts differ
    from their representative's. Equal line totals (part of the fingerprint)
    make it enough to compare the member's distinct lines."""
    counted = (
        lines.join(cand, "source_file")
        .groupBy("rep", "source_file", *content)
        .agg(F.count(F.lit(1)).alias("k"))
    )
    rep_lines = counted.where(F.col("source_file") == F.col("rep")).select(
        "rep", *content, F.col("k").alias("rep_k")
    )
    members = counted.where(F.col("source_file") != F.col("rep"))
    cond = [members["rep"] == rep_lines["rep"]] + [
        members[c].eqNullSafe(rep_lines[c]) for c in content
    ]
    matched = members.join(rep_lines, cond, "left").select(
        "source_file", (F.col("k") == F.col("rep_k")).alias("same")
    )
    return matched.where(~F.coalesce(F.col("same"), F.lit(False))).select("source_file").distinct()


# Reference SQL (DuckDB dialect) over the input tables registered by name.
_RAW = f"({RAW_READINGS_SCAN_SQL})"
_STAGED = f"({STAGED_READINGS_SQL})"
STATION_FILE_CATALOG_SQL = (
    "WITH files AS (SELECT source_file, count(*) AS n_lines, "
    "min(strptime(From_Date, '%Y-%m-%d %H:%M:%S')) AS first_datetime, "
    f"max(strptime(From_Date, '%Y-%m-%d %H:%M:%S')) AS last_datetime FROM {_RAW} GROUP BY ALL), "
    "up AS (SELECT target_path, max(uploaded_at) AS last_uploaded_at FROM aq_uploads "
    "WHERE status = 'success' GROUP BY ALL) "
    "SELECT source_file, nullif(regexp_extract(source_file, '-([A-Z0-9]+)\\.csv', 1), '') "
    "AS station_code, n_lines, first_datetime, last_datetime, last_uploaded_at "
    "FROM files LEFT JOIN up ON files.source_file = up.target_path"
)
_CELLS = ", ".join(p.raw_column for p in POLLUTANTS)
RAW_ROW_ISSUES_SQL = (
    "WITH lines AS (SELECT source_file, From_Date, "
    "nullif(regexp_extract(source_file, '-([A-Z0-9]+)\\.csv', 1), '') AS code, "
    f"[{_CELLS}] AS cells FROM {_RAW}), "
    "cells AS (SELECT source_file, unnest(cells) AS v FROM lines), "
    "issues AS ("
    "SELECT source_file, 'no_station_code' AS issue, count(*) FILTER (WHERE code IS NULL) AS n "
    "FROM lines GROUP BY ALL UNION ALL "
    "SELECT source_file, 'no_datetime', count(*) FILTER (WHERE From_Date IS NULL) FROM lines "
    "GROUP BY ALL UNION ALL "
    "SELECT source_file, 'unparsable_value', count(*) FILTER (WHERE v IS NOT NULL AND NOT "
    "regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN')) "
    "FROM cells GROUP BY ALL UNION ALL "
    "SELECT source_file, 'nan_value', count(*) FILTER (WHERE v = 'NaN') FROM cells GROUP BY ALL) "
    "SELECT * FROM issues WHERE n > 0"
)
STATION_COVERAGE_SQL = (
    "SELECT station_code, parameter, count(*) AS n_rows, count(value) AS n_values, "
    "min(datetime) FILTER (WHERE value IS NOT NULL) AS first_datetime, "
    "max(datetime) FILTER (WHERE value IS NOT NULL) AS last_datetime "
    f"FROM ({LONG_READINGS_SQL}) GROUP BY ALL"
)
DUPLICATE_READINGS_REPORT_SQL = (
    "SELECT station_code, datetime, count(*) AS n_rows, "
    "count(DISTINCT (pm25, pm10, no2, so2, co, ozone)) AS n_versions, "
    "count(DISTINCT (pm25, pm10, no2, so2, co, ozone)) > 1 AS conflicting "
    f"FROM {_STAGED} WHERE station_code IS NOT NULL AND datetime IS NOT NULL "
    "GROUP BY ALL HAVING count(*) > 1"
)
_CONTENT = ", ".join(c for c in RAW_COLUMNS if c != "source_file")
DUPLICATE_FILES_SQL = (
    f"WITH f AS (SELECT source_file, count(*) AS n_lines, list(({_CONTENT}) ORDER BY "
    f"{_CONTENT}) AS lines FROM {_RAW} GROUP BY source_file) "
    "SELECT a.source_file, b.source_file AS copy_file, a.n_lines FROM f a JOIN f b "
    "ON a.n_lines = b.n_lines AND a.source_file < b.source_file AND a.lines = b.lines"
)
