"""Streaming queries over landed inputs.

Stateful queries keep only small partial state: per landed path for the
manifest, and per station code (and year) for the means and check counts.
Station metadata is a fixed lookup applied to that state at each
micro-batch, so the state never grows with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazelake.functions import is_csv_path, year_of
from hazelake.operators import unpivot_partials
from hazelake.operators.aggregates import exact_mean, reading_sums
from hazelake.plans.landing import counted_attempts, manifest_from_partials
from hazelake.plans.models import fact_readings, long_readings, staged_readings
from hazelake.plans.quality import not_null_totals, station_match_counts, totals_to_checks


def stream_table(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files matching `path` (a folder or a glob),
    with the schema of the files already there."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) unless the session chose a provider itself; state then
    need not fit in executor memory. A query restarted from an existing
    checkpoint keeps the provider it was started with."""
    if spark.conf.get(_STATE_STORE, _DEFAULT_STORE) == _DEFAULT_STORE:
        spark.conf.set(_STATE_STORE, _ROCKSDB_STORE)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_landing_manifest(
    uploads: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the landing manifest current as upload attempts arrive.

    Attempts are de-duplicated by upload_id in state (repeated log rows and
    re-delivered files count once), then reduced per landed path to the
    latest attempt and the attempt count. Each micro-batch rewrites the
    manifest table, so a batch replayed after a failure writes the same
    table again.
    """
    attempts = counted_attempts(uploads).dropDuplicates(["upload_id"])
    partials = attempts.groupBy("landed_path").agg(
        F.max(F.struct("uploaded_at", "upload_id", "source_path", "batch_id")).alias("latest"),
        F.count(F.lit(1)).alias("n_uploads"),
    )
    manifest = manifest_from_partials(partials)
    writer = manifest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_overwrite(table_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_fact_append(
    raw: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append model-fact rows as export lines arrive.

    The file sink commits each micro-batch in its metadata log together
    with the checkpoint, so after a restart every line is in the table
    exactly once.
    """
    fact = fact_readings(long_readings(staged_readings(raw.where(is_csv_path("source_file")))))
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _station_lookup(stations: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return stations.select(F.col("file_name").alias("_station_key"), *columns)


def start_yearly_means(
    raw: DataFrame,
    stations: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep yearly means per city and pollutant current.

    Each line is joined to the station lookup as it arrives (a station row
    per match, as the enriched table has), then its readings are added to
    per year and city sums and counts. State is bounded by years x cities;
    no group is ever closed, so late lines of long-past years still update
    their group. Each micro-batch rewrites the small result table.
    """
    staged = staged_readings(raw.where(is_csv_path("source_file")))
    lookup = _station_lookup(stations, ("city",))
    enriched = staged.join(lookup, staged["station_code"] == lookup["_station_key"], "left")
    sums = reading_sums(enriched, [year_of("datetime").alias("year"), F.col("city")])

    def publish(batch: DataFrame, _epoch: int) -> None:
        long = unpivot_partials(batch, ["year", "city"]).where(F.col("n_values") > 0)
        mean = exact_mean(F.col("n_values"), F.col("millionths"), F.col("rest"))
        long.select("year", "city", "parameter", mean.alias("avg_value")).write.mode("overwrite").parquet(table_path)

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_quality_counts(
    raw: DataFrame,
    stations: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the not-null check counts of the fact and enriched tables current.

    Each line meets a per-code summary of the station rows (how many rows
    match, how many of them lack a city), which is unique per code, so one
    global aggregation counts fact rows once and enriched rows once per
    matching station row. The state is six running totals.
    """
    staged = staged_readings(raw.where(is_csv_path("source_file")))
    side = station_match_counts(stations)
    lines = staged.join(side, staged["station_code"] == side["file_name"], "left")
    totals = lines.agg(*not_null_totals())

    def publish(batch: DataFrame, _epoch: int) -> None:
        totals_to_checks(batch).write.mode("overwrite").parquet(table_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
