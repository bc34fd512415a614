"""Logistic regression, shared by the refund and churn models."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.ranking import count_rows
from tillscope.workspace import materialize, new_scratch_path

# Number of hash buckets for categorical features, which keeps the model size independent of the data.
CATEGORICAL_BUCKETS = 2**16
# Regularisation is equivalent to roughly this many examples, so its effect decreases as the data grows.
PRIOR_STRENGTH = 10.0


def with_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label: str,
    n_buckets: int = CATEGORICAL_BUCKETS,
) -> DataFrame:
    """Train on ``train_df`` and add the predicted ``probability`` of the boolean ``label`` to ``test_df``.

    Both inputs need the array columns ``amounts`` (numeric features) and ``traits`` (categorical features).
    Duplicate examples are aggregated into one weighted row, so with coarse numeric features the iterative fit
    scans a small table regardless of input size. All categorical values are used, so ``n_buckets`` should far
    exceed their cardinality.
    """
    target = col(label).cast("double").alias("label")
    weighted_df = materialize(
        count_rows(train_df, ["amounts", "traits", target], "weight")
    )
    n_positive, n_total, n_numeric = weighted_df.select(
        sum_or_zero(col("label") * col("weight")),
        sum_or_zero("weight"),
        F.max(size("amounts")),
    ).first()
    if n_positive in (0, n_total):
        return test_df.withColumn("probability", lit((n_positive + 1) / (n_total + 2)))
    estimator = LogisticRegression(
        weightCol="weight", regParam=PRIOR_STRENGTH / n_total, tol=1e-3
    )
    model = _strip_training_summary(
        test_df.sparkSession,
        estimator.fit(_with_features(weighted_df, n_numeric, n_buckets)),
    )
    scored = model.transform(_with_features(test_df, n_numeric, n_buckets))
    return scored.select(
        *test_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload ``model`` to get a serialisable copy without the training summary.

    A newly fitted model references the session through its training summary, and the session cannot be
    serialised once it has used an ``Observation``.
    """
    path = new_scratch_path(spark, "classifier")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _with_features(df: DataFrame, n_numeric: int, n_buckets: int) -> DataFrame:
    """Add ``features``, a sparse vector of the numeric features followed by the hashed categorical features."""
    stages = [
        VectorSizeHint(inputCol="_amounts", size=n_numeric, handleInvalid="optimistic"),
        HashingTF(
            inputCol="traits", outputCol="_traits", numFeatures=n_buckets, binary=True
        ),
        VectorAssembler(inputCols=["_amounts", "_traits"], outputCol="features"),
    ]
    return PipelineModel(stages).transform(
        df.withColumn("_amounts", array_to_vector("amounts"))
    )
