"""The stored warehouse lineage: fact, stations and enriched tables.

Unlike the model lineage, the stored fact keeps every pollutant of every
line (six rows per line, NULL readings included) and carries units. It is
written by calendar month (`month` partition folders) with the rows of each
pollutant kept together inside a month, so a year-range query reads only
its months and a pollutant filter skips row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazelake.functions import year_of
from hazelake.operators import join_stations, unpivot_readings
from hazelake.plans.models import STAGED_READINGS_SQL, staged_readings
from hazelake.pollutants import POLLUTANTS
from hazelake.sources.files import scan_stations_csv

PARTITION_COLUMN = "month"
# Sort inside each month: pollutant first (clustering), then station and time.
CLUSTER_ORDER = (PARTITION_COLUMN, "parameter", "station_code", "datetime")
# Typed lines dealt to one task. Each becomes six rows, which are sorted in memory.
TASK_LINES = 300_000

FACT_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
    ]
)
ENRICHED_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA.fields[:-1],
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("agency", T.StringType()),
        FACT_SCHEMA.fields[-1],
    ]
)


def warehouse_fact(raw: DataFrame, *, with_source: bool = False) -> DataFrame:
    """Six rows per raw line with units, NULL readings kept; with
    `with_source`, each row also carries the path of its file."""
    staged = staged_readings(raw, keep=["source_file"] if with_source else [])
    ids = ["source_file"] if with_source else []
    return unpivot_readings(staged, [*ids, "station_code", "datetime"], with_unit=True)


def with_month(fact: DataFrame) -> DataFrame:
    """Add the partition column: first day of the reading's UTC month."""
    return fact.withColumn(PARTITION_COLUMN, F.trunc("datetime", "month"))


def lines_by_month(lines: DataFrame, *order: str) -> DataFrame:
    """Typed lines with their month, in as many partitions as their number needs.

    Each partition is one range of month and `order`, by default station and time. Lines
    are a sixth of the rows made from them, so they are moved first and unpivoted
    after. `lines` should be a stored table: it is counted, then sampled for the ranges.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // TASK_LINES))
    return with_month(lines).repartitionByRange(tasks, PARTITION_COLUMN, *(order or ("station_code", "datetime")))


def write_partitioned(df: DataFrame, path: str) -> None:
    """Replace the table at `path` with `df`, one folder per month.

    `df` is already laid out by month (see `lines_by_month`): a month is split
    over as many tasks as its size needs, so a single hot month or station never
    lands in one task. Rows are sorted inside their task, and each file holds one
    pollutant run after another.

    The overwrite is static: months no longer present disappear. It is not
    atomic; readers during a rebuild may see a partial table.
    """
    (
        df.sortWithinPartitions(*CLUSTER_ORDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    first_year: int | None = None,
    last_year: int | None = None,
    *,
    keep_month: bool = False,
) -> DataFrame:
    """Read a month-partitioned table, optionally only a range of years.

    The year range is applied twice: on the `month` partition column, which
    prunes folders before any file is opened, and on the UTC year of
    `datetime`, which is the actual condition (and drops NULL datetimes).
    """
    df = spark.read.schema(schema).parquet(path)
    if first_year is not None or last_year is not None:
        lo = first_year if first_year is not None else 1
        hi = last_year if last_year is not None else 9999
        df = df.where(
            F.col(PARTITION_COLUMN).between(
                F.make_date(F.lit(lo), F.lit(1), F.lit(1)),
                F.make_date(F.lit(hi), F.lit(12), F.lit(1)),
            )
            & year_of("datetime").between(lo, hi)
        )
    return df if keep_month else df.drop(PARTITION_COLUMN)


def build_fact(raw: DataFrame, path: str, staging_path: str | None = None) -> None:
    """Write the stored fact (`aqi_fact`) from raw lines.

    With `staging_path`, the lines are first typed once into a narrow
    Parquet table there. The range partitioning below samples its input
    before the real shuffle, and sampling recomputes everything upstream;
    reading typed columns back is far cheaper than parsing the export text
    twice, and the written table cuts the lineage for retries.
    """
    staged = staged_readings(raw)
    if staging_path is not None:
        staged.write.mode("overwrite").parquet(staging_path)
        staged = raw.sparkSession.read.parquet(staging_path)
    ids = ["station_code", "datetime", PARTITION_COLUMN]
    write_partitioned(unpivot_readings(lines_by_month(staged), ids, with_unit=True), path)


def read_fact(
    spark: SparkSession,
    path: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    return read_partitioned(spark, path, FACT_SCHEMA, first_year, last_year)


def build_stations(stations: DataFrame, path: str) -> None:
    """Write the stored station table (`stations_info`): an uncleaned copy."""
    stations.write.mode("overwrite").parquet(path)


def load_stations(spark: SparkSession, csv_dir: str, path: str) -> None:
    """Write the stored station table from metadata files, read strictly.

    All lines are read into a copy beside the table first: one malformed line
    fails the load and leaves the stored stations as they were.
    """
    files = scan_stations_csv(spark, csv_dir)
    places = {c: F.col(c).cast("double") for c in ("latitude", "longitude") if c in files.columns}
    build_stations(files.withColumns(places), f"{path}_loading")
    build_stations(spark.read.parquet(f"{path}_loading"), path)


def build_enriched(spark: SparkSession, fact_path: str, stations: DataFrame, path: str) -> None:
    """Write the stored enriched table (`aqi_enriched`) with the fact's layout.

    The fact is read month by month as stored and joined to the stations
    without a shuffle of the fact; rows keep their month and order.
    """
    fact = read_partitioned(spark, fact_path, FACT_SCHEMA, keep_month=True)
    enriched = join_stations(fact, stations).select(*ENRICHED_SCHEMA.fieldNames())
    write_partitioned(enriched, path)


def read_enriched(
    spark: SparkSession,
    path: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    return read_partitioned(spark, path, ENRICHED_SCHEMA, first_year, last_year)


def fact_month_profile(staged: DataFrame) -> DataFrame:
    """Rows and missing readings per month and pollutant of the stored fact.

    Computed from the typed lines the fact is made of: every line gives one
    fact row per pollutant, so counting lines and NULL cells per month gives
    the same numbers without materialising six rows per line.
    """
    per_month = staged.groupBy(F.date_trunc("month", "datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(p.column).isNull()).alias(f"m_{p.column}") for p in POLLUTANTS],
    )
    entries = [
        F.struct(
            F.lit(p.label).alias("parameter"),
            F.col(f"m_{p.column}").cast("bigint").alias("n_missing"),
        )
        for p in POLLUTANTS
    ]
    return per_month.select("month", "n_rows", F.inline(F.array(*entries))).select(
        "month", "parameter", "n_rows", "n_missing"
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
WAREHOUSE_FACT_SQL = (
    f"WITH staged AS ({STAGED_READINGS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT station_code, datetime, '{p.label}' AS parameter, {p.column} AS value, "
        f"'{p.unit}' AS unit FROM staged"
        for p in POLLUTANTS
    )
)
WAREHOUSE_ENRICHED_SQL = (
    f"SELECT f.*, s.city, s.state, s.agency FROM ({WAREHOUSE_FACT_SQL}) f "
    "LEFT JOIN aq_stations s ON f.station_code = s.file_name"
)
FACT_YEAR_SLICE_SQL = (
    f"SELECT * FROM ({WAREHOUSE_FACT_SQL}) WHERE year(datetime) BETWEEN 2010 AND 2023"
)
FACT_MONTH_PROFILE_SQL = (
    "SELECT date_trunc('month', datetime)::TIMESTAMP AS month, parameter, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE value IS NULL) AS n_missing FROM ({WAREHOUSE_FACT_SQL}) GROUP BY ALL"
)
WAREHOUSE_STATIONS_SQL = "SELECT * FROM aq_stations"
