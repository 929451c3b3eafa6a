"""Restartable incremental jobs: landing run by run, and keeping the stored
fact current by replacing the rows of each newly landed file.

Both keep a log table with a partition per unit of work (a landing run, or a
merge), which appears as a whole when the unit is done. On restart, logged
units are skipped and the rest are redone from scratch; redoing a unit
overwrites exactly what it wrote before, so a stop at any point cannot lose
or repeat work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazelake.plans.landing import counted_attempts, manifest_from_partials, manifest_partials
from hazelake.operators import unpivot_readings
from hazelake.plans.models import STAGED_READINGS_SQL, staged_readings
from hazelake.plans.warehouse import PARTITION_COLUMN, TASK_LINES, lines_by_month, with_month
from hazelake.pollutants import POLLUTANTS


class Interrupted(RuntimeError):
    """Raised when a job stops on request after a number of commits."""


def _write_partitions(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


RUN_SCHEMA = T.StructType(
    [
        T.StructField("landed_path", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def resume_landing(uploads: DataFrame, runs_path: str, *, max_commits: int | None = None) -> DataFrame:
    """Land the runs of the upload log (one per batch_id, ascending) that
    are not committed yet, then return the manifest of all committed runs.

    The log is read once: the counted attempts of all pending runs are written
    to a staging folder, a partition per run, with one marker row each so that
    a run without successful attempts is committed too. Moving its partition
    into place commits a run. `max_commits` stops the job (raising
    `Interrupted`) after that many runs.
    """
    spark = uploads.sparkSession
    staging = f"{runs_path}_staging"
    markers = uploads.select("batch_id").distinct()
    rows = counted_attempts(uploads).distinct().unionByName(markers, allowMissingColumns=True)
    try:
        done = spark.read.schema(RUN_SCHEMA).parquet(runs_path).select("batch_id").distinct()
        rows = rows.join(done, "batch_id", "left_anti")
    except AnalysisException:
        pass  # nothing is landed yet
    rows.select(*RUN_SCHEMA.fieldNames()).repartition("batch_id").write.mode("overwrite").partitionBy(
        "batch_id"
    ).parquet(staging)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path(staging)) if s.isDirectory()]
    files.mkdirs(path(runs_path))
    for i, name in enumerate(sorted(names, key=lambda n: int(n.partition("=")[2]))):
        if max_commits is not None and i >= max_commits:
            raise Interrupted(f"stopped after {i} runs")
        if not files.rename(path(f"{staging}/{name}"), path(f"{runs_path}/{name}")):
            raise OSError(f"cannot move {staging}/{name} to {runs_path}")
    return landed_manifest(spark, runs_path)


def landed_manifest(spark: SparkSession, runs_path: str) -> DataFrame:
    """The manifest over every committed landing run."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(runs_path)
    return manifest_from_partials(manifest_partials(runs.where(F.col("landed_path").isNotNull())))


MERGE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
    ]
)
# Months holding each file's rows after a step; every file of the step also
# gets a row with has_rows = false, so a file left without rows is recorded.
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
        T.StructField("has_rows", T.BooleanType()),
        T.StructField("step", T.IntegerType()),
    ]
)


def _current_index(spark: SparkSession, index_path: str) -> DataFrame:
    """(source_file, month) of the rows each file has in the fact now: the
    entries of the last step that merged the file."""
    try:
        index = spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    except AnalysisException:
        return spark.createDataFrame([], INDEX_SCHEMA)
    latest = index.groupBy("source_file").agg(F.max("step").alias("step"))
    return index.join(latest, ["source_file", "step"])


def _month_filter(months: list) -> F.Column:
    dated = [m for m in months if m is not None]
    cond = F.col(PARTITION_COLUMN).isin(dated) if dated else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return cond


def _partition_dir(month) -> str:
    value = "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
    return f"{PARTITION_COLUMN}={value}"


def merge_fact_by_file(raw: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Replace the fact rows of each newly landed file with the rows of its lines.

    A file is due when one of its counted uploads was not merged yet, whenever
    that upload was logged, or when it has lines, no upload, and was never
    merged (such as files placed by hand). All files that are due are replaced
    in one pass over the lines, which gives the fact that merging them one
    landing after the other would give.

    The fact (under `root`/fact) keeps monthly partitions; a merge rewrites
    only the months that its files had or now have rows in. It runs in two
    committed phases:

    1. the complete new content of its months is written to
       `root`/staging/step=<k>, and the merge is logged in `root`/staged_log;
    2. those months of the fact are replaced from the staging copy, and the
       file index (`root`/file_index, which months hold each file's rows)
       gets the merge's partition, which is its commit.

    A restart redoes an uncommitted merge from phase 2 when phase 1 was
    logged, so a stop while month folders are being swapped never loses
    the rows of other files. Returns the fact with `source_file`.
    """
    spark = raw.sparkSession
    paths = _MergePaths(root)
    step = _last_step(spark, paths.index) + 1
    if _last_step(spark, paths.staged_log) == step:
        _apply_step(spark, step, paths)
        step += 1
    due = files_due(spark, raw, uploads, paths, step)
    if not due.isEmpty():
        _stage_step(spark, raw, due, step, paths)
        _apply_step(spark, step, paths)
    try:
        return spark.read.schema(MERGE_SCHEMA).parquet(paths.fact).drop(PARTITION_COLUMN)
    except AnalysisException:
        return spark.createDataFrame([], MERGE_SCHEMA).drop(PARTITION_COLUMN)


def _last_step(spark: SparkSession, log_path: str) -> int:
    """The greatest step of a log table; -1 when there is none."""
    try:
        last = spark.read.parquet(log_path).agg(F.max("step")).first()[0]
    except AnalysisException:
        return -1
    return -1 if last is None else int(last)


def files_due(
    spark: SparkSession, raw: DataFrame, uploads: DataFrame, paths: _MergePaths, step: int
) -> DataFrame:
    """(source_file, upload_id) of landings not merged before `step`; a file
    without upload has a NULL upload_id."""
    landed = counted_attempts(uploads).select(F.col("landed_path").alias("source_file"), "upload_id").distinct()
    by_hand = (
        raw.select("source_file")
        .distinct()
        .join(landed, "source_file", "left_anti")
        .withColumn("upload_id", F.lit(None).cast("long"))
    )
    due = landed.unionByName(by_hand)
    if step == 0:
        return due
    merged = spark.read.parquet(paths.merged_files).where(F.col("step") < step)
    same = due["upload_id"].eqNullSafe(merged["upload_id"]) & (due["source_file"] == merged["source_file"])
    return due.join(merged, same, "left_anti")


class _MergePaths:
    def __init__(self, root: str):
        self.root = root
        self.fact = f"{root}/fact"
        self.index = f"{root}/file_index"
        self.staged_log = f"{root}/staged_log"
        self.merged_files = f"{root}/step_files"
        self.lines = f"{root}/step_lines"

    def staging(self, step: int) -> str:
        return f"{self.root}/staging/step={step}"

    def step_files(self, step: int) -> str:
        return f"{self.merged_files}/step={step}"


# Months a staged step replaces; a step touching no month logs one row with
# touched = false.
STAGED_LOG_SCHEMA = T.StructType(
    [
        T.StructField(PARTITION_COLUMN, T.DateType()),
        T.StructField("touched", T.BooleanType()),
        T.StructField("step", T.IntegerType()),
    ]
)


def _stage_step(
    spark: SparkSession, raw: DataFrame, due: DataFrame, step: int, paths: _MergePaths
) -> None:
    """Phase 1: the step's landings, and the new content of every month their files touch."""
    due.write.mode("overwrite").parquet(paths.step_files(step))
    files = spark.read.parquet(paths.step_files(step)).select("source_file").distinct()
    lines = raw.join(files, "source_file", "left_semi")
    staged_readings(lines, keep=["source_file"]).write.mode("overwrite").parquet(paths.lines)
    typed = spark.read.parquet(paths.lines)
    old_months = (
        _current_index(spark, paths.index)
        .join(files, "source_file", "left_semi")
        .where(F.col("has_rows"))
    )
    affected = old_months.select(PARTITION_COLUMN).union(with_month(typed).select(PARTITION_COLUMN)).distinct()
    # One row per calendar month at most, so the list stays small.
    months = [r[0] for r in affected.collect()]
    if months:
        # Range-partitioned so each month is written by as few tasks as its
        # size needs: few files per month, and a large month still splits.
        # New lines are unpivoted after they are moved.
        order = (PARTITION_COLUMN, "source_file", "datetime")
        ids = ["source_file", "station_code", "datetime", PARTITION_COLUMN]
        content = unpivot_readings(lines_by_month(typed, *order[1:]), ids, with_unit=True)
        try:
            fact = spark.read.schema(MERGE_SCHEMA).parquet(paths.fact).where(_month_filter(months))
            tasks = 1 + fact.count() // (TASK_LINES * len(POLLUTANTS))
            kept = fact.join(files, "source_file", "left_anti").repartitionByRange(tasks, *order)
            content = content.unionByName(kept)
        except AnalysisException:
            pass  # nothing is merged yet
        content.sortWithinPartitions(*order).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(
            paths.staging(step)
        )
        rows = [(m, True, step) for m in months]
    else:
        rows = [(None, False, step)]
    log = spark.createDataFrame(rows, STAGED_LOG_SCHEMA).coalesce(1)
    _write_partitions(log, paths.staged_log, "step")


def _apply_step(spark: SparkSession, step: int, paths: _MergePaths) -> None:
    """Phase 2: swap the step's months into the fact, then commit the index."""
    log = spark.read.schema(STAGED_LOG_SCHEMA).parquet(paths.staged_log)
    months = [r[0] for r in log.where((F.col("step") == step) & F.col("touched")).collect()]
    files = spark.read.parquet(paths.step_files(step)).select("source_file").distinct()
    entries = spark.createDataFrame([], INDEX_SCHEMA).drop("step")
    if months:
        staged = spark.read.schema(MERGE_SCHEMA).parquet(paths.staging(step))
        _write_partitions(staged, paths.fact, PARTITION_COLUMN)
        remaining = {r[0] for r in staged.select(PARTITION_COLUMN).distinct().collect()}
        empty = spark.createDataFrame([], MERGE_SCHEMA).drop(PARTITION_COLUMN)
        for month in months:
            if month not in remaining:
                empty.write.mode("overwrite").parquet(f"{paths.fact}/{_partition_dir(month)}")
        entries = (
            staged.join(files, "source_file", "left_semi")
            .select("source_file", PARTITION_COLUMN)
            .distinct()
        )
    entries = entries.withColumn("has_rows", F.lit(True))
    markers = files.select(
        "source_file",
        F.lit(None).cast("date").alias(PARTITION_COLUMN),
        F.lit(False).alias("has_rows"),
    )
    index_rows = entries.unionByName(markers).withColumn("step", F.lit(step))
    _write_partitions(index_rows, paths.index, "step")


# Reference SQL (DuckDB dialect): the merged fact equals the stored fact of
# all current lines, each row with the path of its file.
FACT_MERGE_BY_FILE_SQL = (
    "WITH staged AS (SELECT source_file, "
    + STAGED_READINGS_SQL.removeprefix("SELECT ")
    + ") "
    + " UNION ALL ".join(
        f"SELECT source_file, station_code, datetime, '{p.label}' AS parameter, "
        f"{p.column} AS value, '{p.unit}' AS unit FROM staged"
        for p in POLLUTANTS
    )
)
