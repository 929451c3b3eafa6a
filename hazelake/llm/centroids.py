"""Clusters of vectors: Lloyd's k-means in whole numbers, inside Spark's own expressions.

Vectors are scaled and floored to integers, so every sum is exact and the result
doesn't depend on how rows are dealt to tasks. The centroids, k times the vector's
size in integers, are the only thing that passes the driver; they return to the
executors as literal arrays of the next query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazelake.llm.tables import stored

# Scaled components are held within these bounds, so that no distance overflows.
# With the default scale they are met at components of half a million.
WIDEST = 1 << 27


def scaled(vector: Column, scale: int) -> Column:
    """`floor(scale * x)` of every component x."""
    return F.transform(
        vector, lambda x: F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), F.floor(x.cast("double") * scale)))
    )


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has `size` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def _literal(centroid: list[int]) -> str:
    return f"array({','.join(f'{x}L' for x in centroid)})"


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """Struct of `beyond` and number of the nearest centroid; ties go to the smaller number.

    The squared distance is the vector's squared length plus `beyond`, so the
    length, alike for all centroids, is left out of the comparison.
    """
    each = (
        f"named_struct('beyond', {sum(x * x for x in centroid)}L - 2L *"
        f" aggregate(zip_with({vector}, {_literal(centroid)}, (a, b) -> a * b), 0L, (total, part) -> total + part),"
        f" 'cluster', {number})"
        for number, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({','.join(each)}))")


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors of the k ids with the smallest SHA-256 of `seed:id`, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = points.select(order.alias("o"), "point").orderBy(F.asc_nulls_last("o"), "point").limit(k).collect()
    return [row["point"] for row in rows]


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floored mean of each centroid's vectors; a centroid without vectors stays."""
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    near = points.select("point", nearest("point", centroids)["cluster"].alias("cluster"))
    found = {row[0]: [s // row[1] for s in row[2:]] for row in near.groupBy("cluster").agg(F.count("*"), *sums).collect()}
    return [found.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    k: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Columns `id_col`, `cluster`, `distance` (squared), `cluster_inertia` and `inertia`
    (distance summed over the cluster and over all vectors; null beyond a long) and
    `centroid`, one row for each usable vector.

    Vectors that are null, of another size, or hold a null, NaN or infinite component
    are left out. Repeated rows each count and are each returned. Rows without an id
    take part, but become starting centroids only if there are fewer than k ids. With
    fewer than k vectors there are as many centroids as vectors; an empty table gives
    an empty result. Other columns are ignored, whatever their names.
    """
    points = vectors.where(usable(F.col(vector_col), size)).select(
        F.col(id_col).alias("id"), scaled(F.col(vector_col), scale).alias("point")
    )
    centroids = first_centroids(points, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    near = nearest("point", centroids) if centroids else F.expr("named_struct('beyond', 0L, 'cluster', 0)")
    length = F.aggregate("point", F.lit(0).cast("long"), lambda total, x: total + x * x)
    placed = stored(
        points.select("id", length.alias("length"), near.alias("near")).select(
            "id", "near.cluster", (F.col("length") + F.col("near.beyond")).alias("distance")
        )
    )
    inertia = dict(placed.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    summary = vectors.sparkSession.createDataFrame(
        [(number, inertia.get(number), total, centroid) for number, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return placed.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
