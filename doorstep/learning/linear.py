"""Linear models on a few categorical features, trained on pre-aggregated data.

Rows with identical features are first aggregated into one weighted row, so the source data is scanned once
regardless of the number of optimiser iterations.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from doorstep.storage.scratch import ScratchDir

# Feature hashing keeps the model size fixed, and null or unseen values have no effect instead of raising an error.
_HASHED_FEATURES = 2**14


def train_and_save(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    features: Sequence[str],
    prior_labels: Sequence[float],
    shrinkage: float,
    path: str,
) -> None:
    """Fit ``estimator`` on ``weighted_df`` (``features``, ``label``, ``weight``) and save it to a new ``path``.

    Each of ``prior_labels`` adds a pseudo-observation with null features, so training succeeds on empty or
    single-class data. ``shrinkage`` is the L2 penalty on the summed loss, so its effect decreases with more data.
    """
    spark = weighted_df.sparkSession
    prior_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(prior_labels))).alias("label"), lit(1).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    with ScratchDir(spark) as scratch:
        train_df = scratch.store(
            weighted_df.unionByName(prior_df, allowMissingColumns=True)
        )
        reg_param = shrinkage / train_df.agg(F.sum("weight")).first()[0]
        estimator = estimator.copy().setParams(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
        )
        Pipeline(stages=[hasher, estimator]).fit(train_df).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Apply the model saved at ``path``."""
    return PipelineModel.load(path).transform(df)
