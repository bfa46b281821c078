"""Clusters of vectors around centroids, with inequalities in place of most distances.

The squared distance of two vectors is at least `length` times the squared difference of their means, plus
the squared difference of their deviations from these means.  So centroids are sorted by their mean, and a
vector looks at them outward from its own mean.  It ends once the means alone put every further centroid
out of reach, skips those that the deviations put out of reach, and measures the rest in whole numbers, so
that ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.vectors import integer_vectors, matrix
from ordermart.operators.keys import ensure_checkpoint_dir

# A bound must pass a distance by this share before it rejects: more than rounding can do.
MARGIN = 1e-9


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and its squared distance."""
    length = centroids.shape[1]

    def outline(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means = rows.mean(1)
        return means, np.sqrt(np.square(rows - means[:, None]).sum(1))

    (means, deviations), (centre_means, centre_deviations) = outline(vectors), outline(centroids)
    by_mean = np.argsort(centre_means, kind="stable")
    sorted_means = centre_means[by_mean]
    above = np.searchsorted(sorted_means, means)  # the next centroid to look at on each side
    below = above - 1
    best, found = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
    going = np.arange(len(vectors))
    while going.size:
        up, down = above[going], below[going]
        rise = np.where(up < len(centroids), sorted_means[np.minimum(up, len(centroids) - 1)] - means[going], np.inf)
        fall = np.where(down >= 0, means[going] - sorted_means[np.maximum(down, 0)], np.inf)
        step = np.minimum(rise, fall)
        within = length * np.square(step) <= best[going] * (1 + MARGIN) + MARGIN  # never for an infinite step
        within &= np.isfinite(step)
        going, rises, step = going[within], (rise <= fall)[within], step[within]
        centre = by_mean[np.where(rises, above[going], below[going])]
        above[going[rises]] += 1
        below[going[~rises]] -= 1
        bound = length * np.square(step) + np.square(deviations[going] - centre_deviations[centre])
        near = bound <= best[going] * (1 + MARGIN) + MARGIN
        rows, centre = going[near], centre[near]
        distance = np.square(vectors[rows] - centroids[centre]).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (centre < found[rows]))
        best[rows[closer]], found[rows[closer]] = distance[closer], centre[closer]
    return found, best


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean, rounded down, of the vectors nearest to it; those without any stay."""
    count, length = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, length + 1), np.int64)
        for batch in batches:
            values = matrix(batch.column("vector"), length)
            found, _ = nearest(values, centroids)
            order = np.argsort(found, kind="stable")
            clusters, firsts = np.unique(found[order], return_index=True)
            if clusters.size:
                totals[clusters, :length] += np.add.reduceat(values[order], firsts)
                totals[clusters, length] += np.diff(np.append(firsts, len(values)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(run, "at long, value long").groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)")))
    sums = dict(sums.collect())  # a row for each component of a centroid
    totals = np.array([int(sums.get(at, 0)) for at in range(count * (length + 1))], object).reshape(count, length + 1)
    used = totals[:, length] > 0
    centroids = centroids.copy()
    centroids[used] = (totals[used, :length] // totals[used, length:]).astype(np.int64)
    return centroids


def clustered(rows: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Vectors grouped around `clusters` centroids.

    Reads `vec_id` and `embedding`; components become floor(scale * x).  The first centroids are the vectors
    with the smallest SHA-256 of "seed:vec_id", in that order.  Returns `vec_id`, `cluster`, the squared
    `distance` to its centroid, its sums over the cluster (`cluster_inertia`) and over all vectors (`inertia`),
    and `centroid_sha256`, with one row for each vector, repeated ones included.  Rows that `integer_vectors`
    leaves out and vectors of another length are in no cluster.  Fewer vectors than `clusters` give as many.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    vectors = integer_vectors(rows, scale).where(F.size("vector") == length).checkpoint()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in start], np.int64).reshape(-1, length)
    for _ in range(rounds if start else 0):
        centroids = moved_centroids(vectors, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(matrix(batch.column("vector"), length), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = vectors.mapInArrow(run, "vec_id long, cluster int, distance long").checkpoint()
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # at most `clusters` rows
    whole = sums.agg(F.sum("cluster_inertia")).first()[0]
    texts = [(number, ",".join(map(str, centre))) for number, centre in enumerate(centroids.tolist())]
    names = rows.sparkSession.createDataFrame(texts, "cluster int, text string").select("cluster", F.sha2("text", 256).alias("centroid_sha256"))
    totals = sums.withColumn("inertia", F.lit(whole).cast("long")).join(names, "cluster")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's cluster among forty."""
    return clustered(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
