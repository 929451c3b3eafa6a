"""The yearly city report, kept current delivery by delivery, and a log of what each one changed.

Every accepted delivery is read once and leaves a few sums: one row for each station,
year and pollutant. A later delivery of the same file takes the place of the earlier,
so its sums are added and the earlier ones taken away. All figures, old and new, follow
from these rows; landing a file costs reading that file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazelake.functions import year_of
from hazelake.functions.columns import TIMESTAMP_FORMAT
from hazelake.operators import join_stations, unpivot_readings
from hazelake.operators.aggregates import exact_mean, exact_sums
from hazelake.plans.models import staged_readings
from hazelake.sources.deliveries import TIME_LAYOUTS, lines_of, parsed_deliveries, time_read

# Sums that can be taken away again. NaN and infinite readings are only counted;
# `prints` adds up a hash of every reading, so it tells equal collections of values.
SUMS = {
    "n": "long",
    "millionths": "decimal(38,0)",
    "rest": "double",
    "n_nan": "long",
    "n_above": "long",
    "n_below": "long",
    "prints": "decimal(38,0)",
}
GROUP = ("city", "year", "parameter")
SCHEMA = "delivery_id long, source_file string, station_code string, year long, parameter string, " + ", ".join(
    f"{name} {kind}" for name, kind in SUMS.items()
)


def undated() -> Column:
    """Whether a raw line has a `From_Date` that is no valid time."""
    usual = {pattern: layout for pattern, layout in TIME_LAYOUTS.items() if layout == TIMESTAMP_FORMAT}
    return F.col("From_Date").isNotNull() & time_read(F.col("From_Date"), usual).isNull()


def delivery_sums(parsed: DataFrame) -> DataFrame:
    """Sums of every delivery by station, year and pollutant, from `parsed_deliveries`.

    An accepted delivery also has a row without a pollutant, so one that is held back for a
    date, or has no readings, still takes the place of the delivery before it. A rejected
    delivery has that row too, without its file's name.
    """
    lines = lines_of(parsed.where("reason IS NULL")).withColumn("undated", undated())
    held = lines.where("undated").select("delivery_id").distinct()
    dated = lines.join(held, "delivery_id", "left_anti")
    staged = staged_readings(dated.withColumn("source", F.struct("delivery_id", "source_file")), keep=("source",))
    readings = unpivot_readings(staged, ["source", "station_code", "datetime"]).where("value IS NOT NULL")
    infinity = F.lit(float("inf"))
    finite = ~F.isnan("value") & (F.abs("value") < infinity)
    _, millionths, rest = exact_sums(F.when(finite, F.col("value")), "value")
    # Adding zero makes the two zeros one, which compare as equal but differ in their hash.
    print_ = F.xxhash64(F.col("value") + F.lit(0.0)).cast("decimal(38,0)")
    sums = readings.groupBy("source", "station_code", year_of("datetime").alias("year"), "parameter").agg(
        F.count("value").alias("n"),
        F.coalesce(millionths, F.lit(0)).cast(SUMS["millionths"]).alias("millionths"),
        F.coalesce(rest, F.lit(0.0)).alias("rest"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_if(F.col("value") == infinity).alias("n_above"),
        F.count_if(F.col("value") == -infinity).alias("n_below"),
        F.sum(print_).cast(SUMS["prints"]).alias("prints"),
    )
    seen = parsed.select("delivery_id", F.when(F.col("reason").isNull(), F.col("source_file")).alias("source_file"))
    return seen.unionByName(sums.select("source.*", *sums.columns[1:]), allowMissingColumns=True)


def stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """The sums of all finished runs; what a stopped run left has no success marker and is passed over."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "run-*/_SUCCESS")) or []
    runs = [marker.getPath().getParent().toString() for marker in done]
    return spark.read.schema(SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], SCHEMA)


def updated_sums(deliveries: DataFrame, path: str) -> DataFrame:
    """Store the sums of deliveries that no finished run has read yet; returns those of all."""
    spark = deliveries.sparkSession
    known = stored_sums(spark, path).select("delivery_id").distinct()
    new = deliveries.join(known, "delivery_id", "left_anti")
    if not new.isEmpty():
        run = uuid.uuid4().hex
        parsed_deliveries(new).write.parquet(f"{path}/parsed-{run}")
        delivery_sums(spark.read.parquet(f"{path}/parsed-{run}")).write.parquet(f"{path}/run-{run}")
    return stored_sums(spark, path)


def report_revisions(sums: DataFrame, stations: DataFrame) -> DataFrame:
    """One row for each delivery and group of the yearly report whose readings it changed:
    their number and mean after it, and the mean before it."""
    in_turn = Window.partitionBy("source_file").orderBy("delivery_id")
    accepted = sums.where("parameter IS NULL AND source_file IS NOT NULL").select("source_file", "delivery_id")
    replaced = accepted.distinct().withColumn("by", F.lead("delivery_id").over(in_turn)).where("by IS NOT NULL")
    added = sums.where("parameter IS NOT NULL").drop("source_file")
    taken = added.join(replaced.select("delivery_id", "by"), "delivery_id").select(
        F.col("by").alias("delivery_id"), "station_code", "year", "parameter", *((-F.col(c)).cast(t).alias(c) for c, t in SUMS.items())
    )
    changes = (
        join_stations(added.unionByName(taken), stations, columns=("city",))
        .groupBy("delivery_id", *GROUP)
        .agg(*(F.sum(c).cast(t).alias(c) for c, t in SUMS.items()))
        .where("n != 0 OR prints != 0")
    )
    so_far = Window.partitionBy(*GROUP).orderBy("delivery_id")
    total = {c: F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)) for c in SUMS}
    totals = changes.select("delivery_id", *GROUP, *(column.alias(c) for c, column in total.items()))
    mean = (
        F.when((F.col("n_nan") > 0) | ((F.col("n_above") > 0) & (F.col("n_below") > 0)), F.lit(float("nan")))
        .when(F.col("n_above") > 0, F.lit(float("inf")))
        .when(F.col("n_below") > 0, F.lit(float("-inf")))
        .otherwise(exact_mean(F.col("n"), F.col("millionths"), F.col("rest")))
    )
    return (
        totals.select("delivery_id", *GROUP, F.col("n").alias("n_readings"), mean.alias("avg_value"))
        .withColumn("previous_avg", F.lag("avg_value").over(so_far))
    )


def current_report(revisions: DataFrame) -> DataFrame:
    """The yearly report after the last delivery: city, year, parameter, n_readings, avg_value."""
    last = F.max_by(F.struct("n_readings", "avg_value"), "delivery_id").alias("last")
    return revisions.groupBy(*GROUP).agg(last).select(*GROUP, "last.*").where("n_readings > 0")
