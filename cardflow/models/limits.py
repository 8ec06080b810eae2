"""Linear regression of credit limits on the cardholder's credit score and income."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import ratio
from cardflow.operators.joins import lookup

_PREDICTORS = ("credit_score", "annual_income")


def fit_credit_limits(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each card's ordinary least squares ``expected_limit`` and its ratio to the actual limit.

    Means and covariances are computed in a single pass. The small linear system is solved with the
    pseudoinverse, so the fit is exact even if a predictor is constant or the two are collinear.
    """
    customer_features = customers.select("customer_id", *_PREDICTORS).dropna()
    observations = lookup(
        cards.filter("credit_limit > 0"), customer_features, "customer_id", "inner"
    )

    variables = (*_PREDICTORS, "credit_limit")
    moments = observations.agg(
        F.array(*(F.avg(F.col(x).cast("double")) for x in variables)),
        F.array(
            *(F.array(*(F.covar_pop(x, y) for y in variables)) for x in _PREDICTORS)
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )

    # Scale to unit variance so that income does not dominate credit score when determining numerical rank.
    stddevs = np.sqrt(np.diag(covariances))
    stddevs = np.where(stddevs > 0, stddevs, 1.0)
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.pinv(correlations, rcond=1e-12)
        @ (covariances[:, -1] / stddevs)
        / stddevs
    )

    expected_limit = F.lit(float(means[-1]))
    for predictor, mean, slope in zip(_PREDICTORS, means.tolist(), slopes.tolist()):
        expected_limit += (F.col(predictor).cast("double") - mean) * slope
    predictions = observations.select(
        "card_id", "credit_limit", expected_limit.alias("expected_limit")
    )
    return predictions.withColumn(
        "limit_ratio", ratio("expected_limit", "credit_limit")
    )
