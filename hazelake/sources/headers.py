"""Header checks for export files.

Export columns bind by position, so a file whose header names or order
differ from the expected layout would silently put readings under the wrong
pollutant. This reads only the first line of every file and compares it
with the expected layout before the files are scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.sources.files import file_path

# Sanitised header of an export file, in order.
EXPECTED_HEADER: tuple[str, ...] = (
    "From_Date",
    "PM2_5__ug_m3_",
    "PM10__ug_m3_",
    "NO2__ug_m3_",
    "SO2__ug_m3_",
    "CO__mg_m3_",
    "Ozone__ug_m3_",
    "Remarks",
)


def first_lines(spark: SparkSession, path: str, *, glob: str = "*.csv") -> DataFrame:
    """The first line of every file under `path`: source_file, line.

    Lines are read as text; the first line of a file is the earliest line of
    the split that starts at offset 0, so no file is read beyond the split
    that holds its header and nothing is collected to the driver.
    """
    lines = (
        spark.read.options(pathGlobFilter=glob, recursiveFileLookup=True)
        .text(path)
        .select(
            file_path().alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    first = (
        lines.where(F.col("block_start") == 0)
        .groupBy("source_file")
        .agg(F.min(F.struct("pos", "line")).alias("first"))
    )
    return first.select("source_file", F.col("first.line").alias("line"))


def validate_headers(
    spark: SparkSession,
    path: str,
    expected: Sequence[str] = EXPECTED_HEADER,
    *,
    glob: str = "*.csv",
) -> DataFrame:
    """One row per file: its sanitised header, a status and whether it is accepted.

    status is 'ok', 'order_differs' (same names, other order), or
    'names_differ'. Only 'ok' files are accepted.
    """
    return _judged(first_lines(spark, path, glob=glob), ["source_file"], expected)


def validate_deliveries(deliveries: DataFrame, expected: Sequence[str] = EXPECTED_HEADER) -> DataFrame:
    """`validate_headers` for files delivered as text, one row per delivery.

    `deliveries` has delivery_id, source_file and content. An empty file has
    an empty header and is not accepted.
    """
    first = F.regexp_extract("content", r"\A([^\r\n]*)", 1).alias("line")
    return _judged(deliveries.select("delivery_id", "source_file", first), ["delivery_id", "source_file"], expected)


def _judged(lines: DataFrame, keys: list[str], expected: Sequence[str]) -> DataFrame:
    expected_arr = F.array(*[F.lit(n) for n in expected])
    fields = F.split(F.regexp_replace(F.col("line"), "^\ufeff", ""), ",")
    names = F.transform(
        fields,
        lambda f: F.regexp_replace(F.regexp_replace(F.trim(f), '^"|"$', ""), "[^A-Za-z0-9_]", "_"),
    )
    headers = lines.select(*keys, names.alias("header"))
    same_set = F.array_sort("header") == F.array_sort(expected_arr)
    status = (
        F.when(F.col("header") == expected_arr, "ok")
        .when(same_set, "order_differs")
        .otherwise("names_differ")
    )
    return headers.select(*keys, "header", status.alias("status"), (status == "ok").alias("accepted"))


def accepted_lines(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Lines of the files whose header passed `validate_headers`."""
    return raw.join(checked.where("accepted").select("source_file"), "source_file", "left_semi")
