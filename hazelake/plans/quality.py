"""Declared data checks and station-metadata diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.operators import CheckSpec, run_checks
from hazelake.plans.models import STAGED_READINGS_SQL
from hazelake.plans.warehouse import WAREHOUSE_ENRICHED_SQL, WAREHOUSE_FACT_SQL
from hazelake.pollutants import POLLUTANTS

# The fourteen declared checks: table, not-null columns, unique columns.
STATIONS_EXT_CHECKS = CheckSpec("stations_ext", not_null=("file_name",), unique=("file_name",))
FACT_CHECKS = CheckSpec("aqi_fact", not_null=("station_code", "datetime", "parameter", "value"))
STATIONS_INFO_CHECKS = CheckSpec(
    "stations_info", not_null=("file_name", "city", "state"), unique=("file_name",)
)
ENRICHED_CHECKS = CheckSpec("aqi_enriched", not_null=("station_code", "city", "parameter", "value"))


def quality_report(
    stations_ext: DataFrame,
    aqi_fact: DataFrame,
    stations_info: DataFrame,
    aqi_enriched: DataFrame,
) -> DataFrame:
    """All fourteen checks, one row each; failures are counted, not raised."""
    return run_checks(
        [
            (STATIONS_EXT_CHECKS, stations_ext),
            (FACT_CHECKS, aqi_fact),
            (STATIONS_INFO_CHECKS, stations_info),
            (ENRICHED_CHECKS, aqi_enriched),
        ]
    )


def duplicate_station_codes(stations: DataFrame) -> DataFrame:
    """Non-NULL station codes with more than one metadata row (exact match)."""
    return (
        stations.where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def unmatched_station_readings(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Stored-fact rows without a city, per station code (NULL is a code).

    Every line gives six fact rows. A code with no station row keeps them
    once with a NULL city; a code whose station rows have a NULL city keeps
    them once per such row. So the count is six times the code's lines
    times the number of its NULL-city station rows, or one when it has no
    station row at all. Lines are counted per code, not joined row by row.
    """
    lines = staged.groupBy("station_code").agg(F.count(F.lit(1)).alias("n_lines"))
    per_code = stations.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_station_rows"),
        F.count_if(F.col("city").isNull()).alias("n_null_city"),
    )
    joined = lines.join(per_code, lines["station_code"] == per_code["file_name"], "left")
    multiplier = F.when(F.col("n_station_rows").isNull(), F.lit(1)).otherwise(F.col("n_null_city"))
    n_rows = (F.col("n_lines") * 6 * multiplier).cast("bigint")
    return joined.select("station_code", n_rows.alias("n_rows")).where(F.col("n_rows") > 0)


def idle_stations(stations: DataFrame, staged: DataFrame) -> DataFrame:
    """Station codes (non-NULL, exact match) that no line reports under."""
    reporting = staged.where(F.col("station_code").isNotNull()).select("station_code").distinct()
    described = (
        stations.where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return described.join(
        reporting, described["file_name"] == reporting["station_code"], "left_anti"
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
def _not_null_sql(table: str, source: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {source}"
    )


def _unique_sql(table: str, source: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS check_name, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
    )


_FACT = f"({WAREHOUSE_FACT_SQL})"
_ENRICHED = f"({WAREHOUSE_ENRICHED_SQL})"
QUALITY_REPORT_SQL = (
    "SELECT *, failures = 0 AS passed FROM ("
    + " UNION ALL ".join(
        [
            _not_null_sql("stations_ext", "aq_stations", "file_name"),
            _unique_sql("stations_ext", "aq_stations", "file_name"),
            *[_not_null_sql("aqi_fact", _FACT, c) for c in FACT_CHECKS.not_null],
            *[_not_null_sql("stations_info", "aq_stations", c) for c in STATIONS_INFO_CHECKS.not_null],
            _unique_sql("stations_info", "aq_stations", "file_name"),
            *[_not_null_sql("aqi_enriched", _ENRICHED, c) for c in ENRICHED_CHECKS.not_null],
        ]
    )
    + ")"
)
DUPLICATE_STATION_CODES_SQL = (
    "SELECT file_name, count(*) AS n_records FROM aq_stations WHERE file_name IS NOT NULL "
    "GROUP BY file_name HAVING count(*) > 1"
)
UNMATCHED_STATION_READINGS_SQL = (
    f"SELECT station_code, count(*) AS n_rows FROM {_ENRICHED} WHERE city IS NULL GROUP BY ALL"
)
IDLE_STATIONS_SQL = (
    "SELECT file_name, count(*) AS n_records FROM aq_stations WHERE file_name IS NOT NULL "
    f"AND file_name NOT IN (SELECT station_code FROM ({STAGED_READINGS_SQL}) "
    "WHERE station_code IS NOT NULL) GROUP BY file_name"
)


def station_match_counts(stations: DataFrame) -> DataFrame:
    """Per non-NULL station code: matching rows and rows without a city."""
    return (
        stations.where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_match"),
            F.count_if(F.col("city").isNull()).alias("n_null_city"),
        )
    )


def not_null_totals() -> list:
    """Aggregates over typed lines joined to `station_match_counts`: the
    NULL counts of the stored fact (six rows per line) and of the enriched
    table (those rows once per matching station row, once when none match;
    city NULL on the rows of city-less station rows, or on all of them when
    none match)."""
    n_fact = len(POLLUTANTS)
    matched = F.col("n_match").isNotNull()
    repeat = F.when(matched, F.col("n_match")).otherwise(1)
    null_city = F.when(matched, F.col("n_null_city")).otherwise(1)
    missing = sum(F.col(p.column).isNull().cast("long") for p in POLLUTANTS)
    code_null = F.col("station_code").isNull().cast("long")
    return [
        F.sum(code_null * n_fact).alias("f_code"),
        F.sum(F.col("datetime").isNull().cast("long") * n_fact).alias("f_datetime"),
        F.sum(missing).alias("f_value"),
        F.sum(code_null * n_fact).alias("e_code"),
        F.sum(null_city * n_fact).alias("e_city"),
        F.sum(missing * repeat).alias("e_value"),
    ]


def totals_to_checks(totals: DataFrame) -> DataFrame:
    """The eight not-null check rows of the fact and enriched tables from
    the totals of `not_null_totals`."""
    checks = [
        ("aqi_fact", "station_code", "f_code"),
        ("aqi_fact", "datetime", "f_datetime"),
        ("aqi_fact", "parameter", None),
        ("aqi_fact", "value", "f_value"),
        ("aqi_enriched", "station_code", "e_code"),
        ("aqi_enriched", "city", "e_city"),
        ("aqi_enriched", "parameter", None),
        ("aqi_enriched", "value", "e_value"),
    ]
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.col(total) if total else F.lit(0), F.lit(0))
            .cast("bigint")
            .alias("failures"),
        )
        for table, column, total in checks
    ]
    return totals.select(F.inline(F.array(*entries))).select(
        "table_name",
        "column_name",
        F.lit("not_null").alias("check_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


STREAM_QUALITY_COUNTS_SQL = (
    f"SELECT * FROM ({QUALITY_REPORT_SQL}) WHERE check_name = 'not_null' "
    "AND table_name IN ('aqi_fact', 'aqi_enriched')"
)
