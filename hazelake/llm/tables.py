"""Shared plumbing: reading corpus tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.session import shared_dir

# Rows that Spark sends to Python at once. Texts differ in length by orders of
# magnitude, so a batch stays small even where long ones gather.
BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder, with Python batches sized for whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the cluster's shared checkpoint folder,
    so later steps and lost executors read it instead of computing it again."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def fold(id_col: str, folds: int) -> Column:
    """Which of `folds` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
