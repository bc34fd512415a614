"""Feature scaling and outlier scoring over four user attributes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, log, when, zeroifnull

from tillscope import defaults
from tillscope.functions.numbers import finite
from tillscope.workspace import materialize

# With attributes scaled to unit variance, a covariance eigenvalue below this is floating-point error.
_VARIANCE_EPSILON = 1e-10


@dataclass(frozen=True)
class ScaledUsers:
    """``id, point`` rows with features scaled to unit variance, plus their mean vector and covariance matrix."""

    points: DataFrame
    mean: np.ndarray
    covariance: np.ndarray


def scale_users(users: DataFrame) -> ScaledUsers:
    """Scale age, log income, credit score and account age to unit variance.

    Users with any missing or invalid value are dropped. A constant attribute is scaled to 0.
    """
    attributes = {
        "age": col("age"),
        "log_income": log(finite(col("income"))),
        "credit_score": when(
            col("credit_score") >= defaults.MIN_CREDIT_SCORE, col("credit_score")
        ),
        "reg_days": col("reg_days"),
    }
    valid_users = materialize(
        users.select(
            "id", *(value.alias(name) for name, value in attributes.items())
        ).dropna()
    )
    means, varying, covariance = valid_users.select(
        array(*(zeroifnull(avg(name)) for name in attributes)),
        array(*(F.min(name) < F.max(name) for name in attributes)),
        array(
            *(
                array(*(zeroifnull(covar_pop(a, b)) for b in attributes))
                for a in attributes
            )
        ),
    ).first()
    # The last digits of a variance depend on summation order. Round the scales to keep the output deterministic.
    scales = [
        float(f"{covariance[i][i] ** -0.5:.6g}") if varies else 0.0
        for i, varies in enumerate(varying)
    ]
    point = array(
        *(col(name) * scale for name, scale in zip(attributes, scales, strict=True))
    )
    return ScaledUsers(
        points=valid_users.select("id", point.alias("point")),
        mean=np.multiply(scales, means),
        covariance=np.outer(scales, scales) * covariance,
    )


def score_user_outliers(users: DataFrame) -> DataFrame:
    """Return ``id, score``, where the score is the user's squared Mahalanobis distance from the mean.

    Unusual combinations, such as a very high income with a poor credit score, score high even if each value is
    plausible on its own. Scores average 4, and are all null if the covariance matrix is singular.
    """
    scaled = scale_users(users)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.covariance)
    if eigenvalues.min() < _VARIANCE_EPSILON:
        return scaled.points.select("id", lit(None).cast("double").alias("score"))
    deviations = [col("point")[i] - mean for i, mean in enumerate(scaled.mean.tolist())]

    def project_onto(axis: np.ndarray) -> Column:
        return sum(
            deviation * weight
            for deviation, weight in zip(deviations, axis.tolist(), strict=True)
        )

    score = sum(
        project_onto(axis) ** 2 for axis in (eigenvectors / np.sqrt(eigenvalues)).T
    )
    return scaled.points.select("id", score.alias("score"))
