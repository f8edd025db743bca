"""Spark ML linear models trained on data pooled across all regions, using features independent of region size."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough regularization to make the solution unique when features are constant or collinear.
_REG_PARAM = 1e-5


def clip_feature(value: Column, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` so that a bad reading cannot dominate the fit. Nulls become zero."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )


def assemble_features(features: Sequence[Column]) -> Column:
    """Build the ``features`` array column, replacing nulls with zero."""
    values = F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    return values.alias("features", metadata={"size": len(features)})


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's prediction or log odds from ``features`` as a native expression that supports codegen."""
    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))


def train_regression(samples: DataFrame, label: Column, path: str) -> None:
    """Fit a least-squares regression in a single pass and save it to ``path``, overwriting any existing model."""
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        _add_prior_samples(samples, label, n_labels=1)
    )
    model.write().overwrite().save(path)


def train_classifier(
    samples: DataFrame, label: Column, path: str, max_iterations: int = 25
) -> None:
    """Fit a logistic regression and save it to ``path``, overwriting any existing model."""
    estimator = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=max_iterations, tol=1e-4
    )
    estimator.fit(
        _add_prior_samples(samples, label, n_labels=2)
    ).write().overwrite().save(path)


def _add_prior_samples(samples: DataFrame, label: Column, n_labels: int) -> DataFrame:
    """Add one all-zero sample per label as a prior, so that a model can be fitted even without training data."""
    zeros = F.array_repeat(F.lit(0.0), samples.schema["features"].metadata["size"])
    prior_samples = samples.sparkSession.range(n_labels, numPartitions=1).select(
        zeros, F.col("id").cast("double")
    )
    labelled = samples.select("features", label.cast("double").alias("label")).union(
        prior_samples
    )
    return labelled.withColumn("features", array_to_vector("features"))
