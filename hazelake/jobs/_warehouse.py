"""Building and reusing the stored warehouse tables of a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.plans import warehouse as wh
from hazelake.plans.landing import landing_manifest
from hazelake.plans.models import staged_readings
from hazelake.plans.quality import quality_report
from hazelake.sources import Lake, register_external
from hazelake.sources.landing import land_logged
from hazelake.sources.tables import RAW_TABLE, STATIONS_TABLE

FACT = "aqi_fact"
STATIONS_INFO = "stations_info"
ENRICHED = "aqi_enriched"
MANIFEST = "landing_manifest"
LANDING_LOG = "landing_log"
QUALITY = "quality_report"
STAGED_LINES = "staged_lines"
_SIGNATURE = "_warehouse_signature"
_STAGED_SIGNATURE = "_staged_signature"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_signature(lake: Lake) -> str:
    """A fingerprint of the warehouse inputs: path, size and modification
    time of every input file, combined without collecting the listing."""
    paths = [lake.input_path(RAW_TABLE), lake.input_path(STATIONS_TABLE)]
    listing = lake.spark.read.format("binaryFile").load(paths).select(
        "path", "modificationTime", "length"
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")).alias("h"),
    ).first()
    return f"{row['n']}:{row['h']}"


def _stored_signature(lake: Lake, name: str) -> str | None:
    try:
        row = lake.spark.read.parquet(lake.table_path(name)).first()
    except Exception:
        return None
    return None if row is None else row["signature"]


def _store_signature(lake: Lake, name: str, signature: str) -> None:
    df = lake.spark.createDataFrame([(signature,)], "signature string")
    df.coalesce(1).write.mode("overwrite").parquet(lake.table_path(name))


def staged_lines(lake: Lake) -> DataFrame:
    """The typed export lines, stored once per version of the inputs.

    Reports read typed columns from this table instead of parsing the
    export text again; it is rewritten only when the input files change
    (path, size or modification time).
    """
    signature = input_signature(lake)
    path = lake.table_path(STAGED_LINES)
    if _stored_signature(lake, _STAGED_SIGNATURE) != signature:
        # Cleared first: a rewrite that stops midway must not be trusted.
        _store_signature(lake, _STAGED_SIGNATURE, "")
        staged_readings(lake.raw_lines()).write.mode("overwrite").parquet(path)
        _store_signature(lake, _STAGED_SIGNATURE, signature)
    return lake.spark.read.parquet(path)


def stations_ext(lake: Lake) -> DataFrame:
    """The station metadata files, registered by name without copying."""
    return register_external(lake.stations(), "stations_ext")


def build_fact_table(lake: Lake) -> None:
    """Rebuild the stored fact (and the typed lines it is made from).

    The other warehouse tables stay as they are; if they were current for
    these inputs before, they are still current after.
    """
    signature = input_signature(lake)
    was_current = _stored_signature(lake, _SIGNATURE) == signature
    _store_signature(lake, _SIGNATURE, "")
    _store_signature(lake, _STAGED_SIGNATURE, "")
    wh.build_fact(lake.raw_lines(), lake.table_path(FACT), lake.table_path(STAGED_LINES))
    _store_signature(lake, _STAGED_SIGNATURE, signature)
    if was_current:
        _store_signature(lake, _SIGNATURE, signature)


def build_stations_table(lake: Lake) -> None:
    """Rebuild the stored station table; the rest of the warehouse keeps
    its state, as for `build_fact_table`."""
    signature = input_signature(lake)
    was_current = _stored_signature(lake, _SIGNATURE) == signature
    _store_signature(lake, _SIGNATURE, "")
    wh.build_stations(stations_ext(lake), lake.table_path(STATIONS_INFO))
    if was_current:
        _store_signature(lake, _SIGNATURE, signature)


def build_warehouse(lake: Lake) -> None:
    """Rebuild fact, stations and enriched tables from the current inputs.

    The input signatures are cleared first and stored last, so tables left
    half-written by a stopped build are never taken as current. They are taken
    before the inputs are read: a file that lands meanwhile makes the next
    query build again.
    """
    spark = lake.spark
    signature = input_signature(lake)
    _store_signature(lake, _SIGNATURE, "")
    _store_signature(lake, _STAGED_SIGNATURE, "")
    wh.build_fact(lake.raw_lines(), lake.table_path(FACT), lake.table_path(STAGED_LINES))
    wh.build_stations(stations_ext(lake), lake.table_path(STATIONS_INFO))
    wh.build_enriched(
        spark,
        lake.table_path(FACT),
        spark.read.parquet(lake.table_path(STATIONS_INFO)),
        lake.table_path(ENRICHED),
    )
    _store_signature(lake, _STAGED_SIGNATURE, signature)
    _store_signature(lake, _SIGNATURE, signature)


def derived_table(lake: Lake, name: str, build) -> DataFrame:
    """A table computed from the stored warehouse by `build(lake)`, kept
    until the warehouse is rebuilt from other inputs.

    The warehouse is brought up to date first; the table is rewritten only
    when its marker differs from the warehouse's input signature.
    """
    ensure_warehouse(lake)
    signature = _stored_signature(lake, _SIGNATURE)
    marker = f"_{name}_signature"
    path = lake.table_path(name)
    if not signature or _stored_signature(lake, marker) != signature:
        _store_signature(lake, marker, "")
        build(lake).write.mode("overwrite").parquet(path)
        _store_signature(lake, marker, signature or "")
    return lake.spark.read.parquet(path)


def ensure_warehouse(lake: Lake) -> None:
    """Build the warehouse unless it was already built from these inputs."""
    if _stored_signature(lake, _SIGNATURE) != input_signature(lake):
        build_warehouse(lake)


def stored_fact(lake: Lake, first_year: int | None = None, last_year: int | None = None):
    return wh.read_fact(lake.spark, lake.table_path(FACT), first_year, last_year)


def stored_enriched(lake: Lake, first_year: int | None = None, last_year: int | None = None):
    return wh.read_enriched(lake.spark, lake.table_path(ENRICHED), first_year, last_year)


def stored_stations(lake: Lake) -> DataFrame:
    return lake.spark.read.parquet(lake.table_path(STATIONS_INFO))


def land_uploads(lake: Lake, source_root: str = "") -> DataFrame:
    """Copy the uploaded files that exist to the lake's `aqi_data` folder and record what
    became of each in the landing log; returns the stored manifest."""
    manifest = write_table(landing_manifest(lake.uploads()), lake.table_path(MANIFEST))
    write_table(land_logged(manifest, lake.root, source_root), lake.table_path(LANDING_LOG))
    return manifest


def refresh_warehouse(lake: Lake) -> DataFrame:
    """Land files, rebuild every table and store the checks; returns the
    stored enriched table. Check failures are reported, not raised."""
    land_uploads(lake)
    build_warehouse(lake)
    checks = quality_report(
        stations_ext(lake), stored_fact(lake), stored_stations(lake), stored_enriched(lake)
    )
    write_table(checks, lake.table_path(QUALITY))
    return stored_enriched(lake)
