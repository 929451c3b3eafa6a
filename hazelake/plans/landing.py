"""The landing log: which upload produced the current copy of each file.

Files are landed by copying them into the lake folder under their base
name; a later copy of the same name overwrites the earlier one. The log of
attempts (`aq_uploads`) therefore determines, per landed path, the attempt
whose copy is current. Identical log rows are the same attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.functions import is_csv_path, landing_path


def counted_attempts(uploads: DataFrame, prefix: str = "aqi_data/") -> DataFrame:
    """Successful attempts on `.csv` files, with the path they landed at."""
    return uploads.where((F.col("status") == "success") & is_csv_path("source_path")).select(
        landing_path("source_path", prefix).alias("landed_path"),
        "source_path",
        "upload_id",
        "batch_id",
        F.col("uploaded_at").cast("timestamp").alias("uploaded_at"),
    )


def manifest_partials(attempts: DataFrame) -> DataFrame:
    """Per landed path: the latest attempt (greatest uploaded_at, then
    upload_id) and the set size of distinct attempt ids.

    The latest attempt is a `max` over a struct, which merges partially on
    the map side, and repeated log rows cannot change it.
    """
    latest = F.max(F.struct("uploaded_at", "upload_id", "source_path", "batch_id"))
    return attempts.groupBy("landed_path").agg(
        latest.alias("latest"),
        F.count_distinct("upload_id").alias("n_uploads"),
    )


def manifest_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "landed_path",
        F.col("latest.source_path").alias("source_path"),
        F.col("latest.upload_id").alias("upload_id"),
        F.col("latest.batch_id").alias("batch_id"),
        F.col("latest.uploaded_at").alias("uploaded_at"),
        F.col("n_uploads").cast("bigint").alias("n_uploads"),
    )


def landing_manifest(uploads: DataFrame, prefix: str = "aqi_data/") -> DataFrame:
    """One row per landed path with its current attempt and attempt count."""
    return manifest_from_partials(manifest_partials(counted_attempts(uploads, prefix)))


def upload_failures(uploads: DataFrame) -> DataFrame:
    """Files whose upload failed: failed attempts, the last failure and the
    first success after it (NULL when none). Identical log rows count once."""
    attempts = uploads.select(
        "target_path", "upload_id", "status", F.col("uploaded_at").cast("timestamp")
    )
    failed = (
        attempts.where(F.col("status") == "failed")
        .groupBy("target_path")
        .agg(
            F.count_distinct("upload_id").alias("n_failed"),
            F.max("uploaded_at").alias("last_failed_at"),
        )
    )
    successes = attempts.where(F.col("status") == "success").select(
        F.col("target_path").alias("_t"), F.col("uploaded_at").alias("_at")
    )
    later = failed.join(
        successes,
        (failed["target_path"] == successes["_t"]) & (successes["_at"] > failed["last_failed_at"]),
        "left",
    )
    return later.groupBy("target_path", "n_failed", "last_failed_at").agg(
        F.min("_at").alias("recovered_at")
    ).select(
        "target_path",
        F.col("n_failed").cast("bigint").alias("n_failed"),
        "last_failed_at",
        "recovered_at",
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
LAND_FILES_SQL = (
    "WITH a AS (SELECT DISTINCT 'aqi_data/' || regexp_extract(source_path, '[^/]*$') AS "
    "landed_path, source_path, upload_id, batch_id, uploaded_at FROM aq_uploads "
    "WHERE status = 'success' AND suffix(source_path, '.csv')) "
    "SELECT landed_path, arg_max(source_path, (uploaded_at, upload_id)) AS source_path, "
    "arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id, "
    "arg_max(batch_id, (uploaded_at, upload_id)) AS batch_id, max(uploaded_at) AS uploaded_at, "
    "count(DISTINCT upload_id) AS n_uploads FROM a GROUP BY landed_path"
)
UPLOAD_FAILURES_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM aq_uploads), f AS (SELECT target_path, "
    "count(DISTINCT upload_id) AS n_failed, max(uploaded_at) AS last_failed_at FROM u "
    "WHERE status = 'failed' GROUP BY ALL) SELECT f.*, (SELECT min(uploaded_at) FROM u "
    "WHERE u.target_path = f.target_path AND status = 'success' AND uploaded_at > "
    "f.last_failed_at) AS recovered_at FROM f"
)
