"""K-means clustering of full decklists into deck families."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.models.features import build_card_vector
from deckmeta.operators.decks import deduplicate_decklists, join_results_to_entries
from deckmeta.sources.scratch import materialize

_LISTS_PER_BLOCK = 128


def cluster_decklists(
    decklists: DataFrame, vector_size: int, num_clusters: int = 40, seed: int = 7
) -> DataFrame:
    """Assign each entry a k-means ``cluster`` and the ``distance`` from its decklist to the cluster centroid.

    Identical decklists are deduplicated before clustering and weighted by their count.
    """
    decklists = materialize(decklists)
    distinct = deduplicate_decklists(decklists).drop("first")
    distinct = materialize(
        distinct.withColumn("features", build_card_vector(F.col("cards"), vector_size))
    )
    if distinct.isEmpty():
        return decklists.drop("cards").withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        )

    model = KMeans(
        k=num_clusters, seed=seed, weightCol="lists", predictionCol="cluster"
    ).fit(distinct)
    assigned = model.transform(distinct)
    # Recompute the centroids because the fitted centres lag one iteration behind the final assignment.
    centroids = np.zeros((num_clusters, vector_size))
    weighted_mean = Summarizer.mean(F.col("features"), F.col("lists").cast("double"))
    for cluster, centroid in assigned.groupBy("cluster").agg(weighted_mean).collect():
        centroids[cluster] = centroid.toArray()
    return join_results_to_entries(
        decklists,
        assigned.select(
            "fingerprint", "cluster", _distance_to_centroid(centroids).alias("distance")
        ),
    )


def _distance_to_centroid(centroids: np.ndarray) -> Column:
    """Compute the Euclidean distance from each decklist to its centroid.

    Subtracts element-wise because the usual norm expansion loses all precision on a decklist with an extreme card count.
    """

    @F.arrow_udf("double")
    def distance(cluster: pa.Array, cards: pa.Array, copies: pa.Array) -> pa.Array:
        distances = np.empty(len(cluster))
        for start in range(0, len(cluster), _LISTS_PER_BLOCK):
            block = slice(start, start + _LISTS_PER_BLOCK)
            diffs = centroids[cluster[block]]
            row_indices = np.repeat(np.arange(len(diffs)), cards[block].value_lengths())
            diffs[row_indices, cards[block].flatten()] -= copies[block].flatten()
            distances[block] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        return pa.array(distances)

    return distance("cluster", "cards.card", "cards.copies")
