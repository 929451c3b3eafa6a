"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelake.llm import (
    articles,
    bpe,
    centroids,
    decontaminate,
    fluency,
    jaccard,
    language,
    perplexity,
    quality,
    repeats,
    urls,
    vectors,
)
from hazelake.llm.tables import fold, read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of 5-word shingles and its group of near copies."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict: allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge(pages).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat, with a document that has them first."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in phrases of the benchmark."""
    return decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    return bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    model = quality.fit(docs.where("not held_out"), read_table(spark, folder, "labels"))
    return quality.scored(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out")
    )
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extract(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar embeddings for every hundredth one, searched among all."""
    rows = read_table(spark, folder, "embeddings")
    return vectors.top_k(rows, rows.where("vec_id % 100 = 0"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by words and by the suffix tree; a fifth is held out from learning."""
    held_out = fold("doc_id", 5) == 1
    return perplexity.scores(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster of forty, its distance to the centroid and the clusters' inertia."""
    clusters = centroids.cluster(read_table(spark, folder, "embeddings"))
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetitions and perplexity, and whether the quality rules keep it."""
    return fluency.judge(read_table(spark, folder, "documents"))
