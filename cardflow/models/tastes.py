"""Customer peer groups, clustered on embeddings of customer-merchant interactions.

Embeddings use the leading singular vectors of the customer-merchant matrix, computed by subspace
iteration (Halko et al., "Finding Structure with Randomness", 2011). Each step is a join and a sum, so
a hot merchant key is distributed across tasks. ALS would solve for it in a single task.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup
from cardflow.sources.scratch import Scratch, materialize

_EMBEDDING_COLUMNS = [f"taste_{n}" for n in range(8)]
_POWER_ITERATIONS = 3


def assign_peer_groups(
    interactions: DataFrame, num_groups: int = 12, seed: int = 0
) -> DataFrame:
    """Assign each customer a zero-based group ID (``peers``) from distinct (``customer_id``, ``merchant``) pairs."""
    if interactions.isEmpty():
        return interactions.select("customer_id", F.lit(0).alias("peers"))
    random_init = {
        column: F.xxhash64(F.lit(f"{seed} {column}"), "merchant") / 2.0**63
        for column in _EMBEDDING_COLUMNS
    }
    merchant_vectors = (
        interactions.select("merchant").distinct().withColumns(random_init)
    )
    with Scratch(interactions.sparkSession) as scratch:
        for _ in range(_POWER_ITERATIONS):
            customer_vectors = _sum_neighbor_vectors(
                interactions, merchant_vectors, "merchant", "customer_id"
            )
            merchant_vectors = _orthonormalize(
                scratch.materialize(
                    _sum_neighbor_vectors(
                        interactions, customer_vectors, "customer_id", "merchant"
                    )
                )
            )
        customer_vectors = scratch.materialize(
            _sum_neighbor_vectors(
                interactions, merchant_vectors, "merchant", "customer_id"
            )
        )

        # Normalize the embeddings: direction captures preferences, while magnitude only reflects activity.
        embeddings = customer_vectors.select(
            "customer_id", array_to_vector(F.array(*_EMBEDDING_COLUMNS)).alias("taste")
        )
        normalized = Normalizer(inputCol="taste", outputCol="features").transform(
            embeddings
        )
        model = KMeans(k=num_groups, seed=seed, maxIter=10, predictionCol="peers").fit(
            normalized
        )
        return materialize(model.transform(normalized).select("customer_id", "peers"))


def _sum_neighbor_vectors(
    interactions: DataFrame, vectors: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    """Join ``vectors`` to ``interactions`` on ``join_key`` and sum them by ``group_key``."""
    return (
        lookup(interactions, vectors, join_key, "inner")
        .groupBy(group_key)
        .agg(*(F.sum(column).alias(column) for column in _EMBEDDING_COLUMNS))
    )


def _orthonormalize(merchant_vectors: DataFrame) -> DataFrame:
    """Orthonormalize the embedding columns. Dimensions beyond the numerical rank are set to 0."""
    gram_entries = merchant_vectors.selectExpr(
        *(f"sum({x} * {y})" for x in _EMBEDDING_COLUMNS for y in _EMBEDDING_COLUMNS)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(gram_entries, (len(_EMBEDDING_COLUMNS), -1))
    )
    norms = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    weights = (eigenvectors / norms).T.tolist()
    projections = (
        " + ".join(
            f"{weight:e} * {column}" for weight, column in zip(row, _EMBEDDING_COLUMNS)
        )
        for row in weights
    )
    return merchant_vectors.withColumns(
        dict(zip(_EMBEDDING_COLUMNS, map(F.expr, projections)))
    )
