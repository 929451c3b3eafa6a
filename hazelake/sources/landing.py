"""Landing local export files in the lake folder.

Files are copied on the executors, never through the driver: the listing
is a Spark DataFrame of paths and sizes (file contents are not read into
it), and each task streams its files to the target in chunks. All copies
that share a target name go to one task, oldest file first, so the latest one
wins. A copy gets its final name when it is complete, so a stopped copy leaves
only a `.part` file, which scans of `*.csv` skip.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPY_SCHEMA = "source_path string, landed_path string, bytes long"
LOG_SCHEMA = "landed_path string, source_path string, upload_id long, status string, bytes long"
_CHUNK = 8 << 20


def _uri(path: str) -> str:
    """An escaped URI for a path or location as Spark writes it."""
    scheme, found, rest = path.partition(":/")
    if not found or "/" in scheme:
        scheme, rest = "file", path
    if scheme == "file":
        return "file:///" + quote(rest.lstrip("/"))
    return ("s3" if scheme == "s3a" else scheme) + ":/" + quote(rest, safe="/:@")


def _copy(source: str, target: str) -> None:
    src_fs, src = pafs.FileSystem.from_uri(_uri(source))
    dst_fs, dst = pafs.FileSystem.from_uri(_uri(target))
    dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    part = f"{dst}.{uuid.uuid4().hex}.part"
    with src_fs.open_input_stream(src) as reader, dst_fs.open_output_stream(part) as writer:
        while chunk := reader.read(_CHUNK):
            writer.write(chunk)
    dst_fs.move(part, dst)


def _copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for source, target in zip(pdf["source_path"], pdf["landed_path"]):
            _copy(source, target)
        yield pdf[["source_path", "landed_path", "bytes"]]


def _found(path: str) -> pafs.FileInfo:
    files, name = pafs.FileSystem.from_uri(_uri(path))
    return files.get_file_info(name)


def _landed(source: str, target: str) -> tuple[str, int | None]:
    """Copy one logged file unless the lake has it; returns its status and size (see `land_logged`)."""
    try:
        file = _found(source)
        if file.is_file:
            files, name = pafs.FileSystem.from_uri(_uri(source))
            files.open_input_stream(name).close()
    except PermissionError:
        return "unreadable", None
    if not file.is_file:
        return "missing", None
    held = _found(target)
    if held.is_file and held.size == file.size and held.mtime_ns >= file.mtime_ns:
        return "current", file.size
    _copy(source, target)
    return "copied", file.size


def land_logged(manifest: DataFrame, lake_dir: str, source_root: str = "") -> DataFrame:
    """Copy the file behind every row of a landing manifest to its place in the lake.

    The upload log names files by the path they were sent from, below `source_root`,
    which all executors must reach. Returns landed_path, source_path, upload_id,
    status and bytes: `copied`, `current` (the lake already has this copy, judged by
    size and time), `missing` (the log names a file that isn't there) or `unreadable` (it
    may not be read); what the lake has of these stays. The copies run when the result is computed, and can be repeated.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            paths = zip(pdf["source_path"], pdf["landed_path"])
            states = [_landed(source_root.rstrip("/") + s, f"{lake_dir.rstrip('/')}/{t}") for s, t in paths]
            log = pdf.assign(status=[s for s, _ in states], bytes=pd.array([b for _, b in states], "Int64"))
            yield log

    named = manifest.select("landed_path", "source_path", "upload_id")
    return named.repartition("landed_path").mapInPandas(run, LOG_SCHEMA)


def copy_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    *,
    glob: str = "*.csv",
    name_prefix: str = "",
) -> DataFrame:
    """Copy every file matching `glob` under `source_dir` (recursively) to
    `target_dir` under its base name (with an optional prefix), and return
    one row per copy: source_path, landed_path, bytes.

    The copy runs when the result is computed; `land` runs it and stores the
    rows. An empty source folder gives no rows and no error.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob, recursiveFileLookup=True)
        .load(source_dir)
        .select(F.col("path").alias("source_path"), F.col("length").alias("bytes"), "modificationTime")
    )
    target = target_dir.rstrip("/") + "/" + name_prefix
    planned = listing.select(
        "source_path",
        F.concat(F.lit(target), F.substring_index("source_path", "/", -1)).alias("landed_path"),
        "bytes",
        "modificationTime",
    )
    ordered = planned.repartition("landed_path").sortWithinPartitions("landed_path", "modificationTime", "source_path")
    return ordered.drop("modificationTime").mapInPandas(_copy_batches, COPY_SCHEMA)


def land(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    manifest_path: str,
    *,
    glob: str = "*.csv",
    name_prefix: str = "",
) -> DataFrame:
    """Copy the files and store the copy log at `manifest_path`; returns it."""
    copy_files(spark, source_dir, target_dir, glob=glob, name_prefix=name_prefix).write.mode(
        "overwrite"
    ).parquet(manifest_path)
    return spark.read.parquet(manifest_path)
