"""From raw documents to training tokens, in stages that can be run and checked one by one.

Each stage takes the session, the documents that the one before it kept and the
folder of all tables, and returns a DataFrame. All but the last return the columns
of `documents`. `run` writes every stage's result to the cluster's shared folder
and reads it again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.llm import bpe, decontaminate, jaccard, quality, repeats
from hazelake.llm.tables import fold, read_table
from hazelake.session import shared_dir

# Held beside the documents' own columns while they are judged.
SCORE = "__quality_score"


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from three quarters of the labels."""
    model = quality.fit(docs.where(fold("doc_id", 4) != 2), read_table(spark, folder, "labels"))
    good = quality.scored(docs, model, score_col=SCORE).where(F.col(SCORE) >= quality.ACCEPTED)
    return good.select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; those without words or id stay."""
    copies = jaccard.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return _with_length(repeats.without_repeats(docs))


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the words of benchmark phrases."""
    return _with_length(decontaminate.decontaminated(docs, read_table(spark, folder, "benchmark")))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids and their number."""
    return bpe.encode(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeats),
    ("benchmark", cut_benchmark),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    out = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
