"""Customer segmentation by spending and credit score."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import total
from cardflow.operators.selection import filter_charges, with_owner
from cardflow.sources.scratch import materialize


def segment_customers(
    transactions: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on customers that have a credit score and at least one charge.

    The features are log charge count, log charge total and credit score, each standardized
    to zero mean and unit variance.
    """
    charges_by_card = filter_charges(transactions).groupBy("card_id")
    card_spending = charges_by_card.agg(
        F.count("*").alias("charges"), F.sum("amount").alias("amount")
    )
    customer_spending = materialize(
        with_owner(card_spending, cards)
        .groupBy("customer_id")
        .agg(
            F.sum("charges").alias("charge_count"),
            total("amount").alias("charge_total"),
        )
        .join(customers.select("customer_id", "credit_score").dropna(), "customer_id")
    )
    output_columns = ("customer_id", "charge_count", "charge_total", "segment")
    if customer_spending.isEmpty():
        return customer_spending.withColumn("segment", F.lit(0)).select(*output_columns)

    feature_array = F.array(
        F.log("charge_count"),
        F.log("charge_total"),
        F.col("credit_score").cast("double"),
    )
    features = customer_spending.withColumn("point", array_to_vector(feature_array))
    stages = [
        StandardScaler(withMean=True, inputCol="point", outputCol="features"),
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*output_columns)
    )
