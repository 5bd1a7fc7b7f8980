"""Linear and logistic regression: fitted by MLlib, applied as a plain column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWTON_STEPS = 25
TOLERANCE = 1e-7
# Target encoding smoothing: the weight, in rows, of the global mean in each batch's mean label.
PRIOR_ROWS = 30


@dataclass(frozen=True)
class LinearModel:
    """Weights on the original feature scales. Nulls are imputed with the training mean.

    ``batch_effects`` holds the additive effect of each client batch; unseen batches contribute 0.
    """

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]
    training_rows: int
    batch_effects: Mapping[int, float] = field(default_factory=dict)

    def contribution(self, features: Mapping[str, Column]) -> Column:
        """Return the contribution of ``features`` to the linear predictor; never null."""
        terms = (
            F.coalesce(value, F.lit(self.means[name])) * self.weights[name]
            for name, value in features.items()
            if name in self.weights
        )
        return sum(terms, F.lit(0.0))

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor (log odds for a logistic model)."""
        return (
            self.contribution(features)
            + self.intercept
            + _lookup_by_batch(self.batch_effects)
        )


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    *,
    logistic: bool,
    ridge: float = 0.0,
    by_batch: bool = False,
) -> LinearModel:
    """Fit a model of ``label`` on all of ``df``, excluding zero-variance features.

    With few features, Newton's method takes one pass for a linear model and about six for a
    logistic one, whereas gradient methods take dozens. ``df`` should be cheap to recompute.

    ``by_batch`` estimates an effect per ``batch`` by adding a target-encoded feature: the
    deviation of the batch's mean label from the global mean.
    """
    encodings = _target_encode_batches(df, label) if by_batch else {}
    features = {**features, "batch_lead": _lookup_by_batch(encodings)}
    training_df = df.select(
        label.cast("double").alias("label"),
        *[value.alias(n) for n, value in features.items()],
    )
    stats_df = (
        training_df.unpivot([], None, "name", "value")
        .groupBy("name")
        .agg(
            F.count("*").alias("rows"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("spread"),
        )
    )
    stats = {row.name: row for row in stats_df.collect()}
    if not stats:
        return LinearModel(0.0, {}, {}, 0)
    _, row_count, baseline, label_stddev = stats["label"]
    means = {name: stats[name].mean for name in features if stats[name].spread}
    stddevs = {name: stats[name].spread for name in means}
    if not means or not label_stddev:
        if logistic:
            baseline = math.log(
                (baseline * row_count + 0.5) / ((1 - baseline) * row_count + 0.5)
            )
        return LinearModel(baseline, {}, {}, row_count)

    scaled = [
        F.coalesce((F.col(name) - means[name]) / stddevs[name], F.lit(0.0))
        for name in means
    ]
    vectors = training_df.select(
        "label", array_to_vector(F.array(*scaled)).alias("features")
    )
    vectors.persist()
    try:
        intercept, coefficients = _fit_coefficients(vectors, logistic, ridge)
    finally:
        vectors.unpersist()
    weights = {
        name: value / stddevs[name]
        for name, value in zip(means, coefficients, strict=True)
    }
    intercept -= sum(weights[name] * means[name] for name in means)
    batch_weight = weights.pop("batch_lead", 0.0)
    batch_effects = {
        batch: batch_weight * encoding for batch, encoding in encodings.items()
    }
    return LinearModel(intercept, weights, means, row_count, batch_effects)


def _target_encode_batches(df: DataFrame, label: Column) -> dict[int, float]:
    batches = (
        df.groupBy("batch").agg(F.count("*"), F.sum(label.cast("double"))).collect()
    )
    mean = sum(total for *_, total in batches) / max(
        sum(count for _, count, _ in batches), 1
    )
    return {
        batch: (total - mean * count) / (count + PRIOR_ROWS)
        for batch, count, total in batches
        if batch is not None
    }


def _lookup_by_batch(values: Mapping[int, float]) -> Column:
    if not values:
        return F.lit(0.0)
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.coalesce(lookup_map[F.col("batch")], F.lit(0.0))


def _fit_coefficients(
    vectors: DataFrame, logistic: bool, ridge: float
) -> tuple[float, list[float]]:
    family = "binomial" if logistic else "gaussian"
    model = GeneralizedLinearRegression(
        family=family, regParam=ridge, maxIter=NEWTON_STEPS, tol=TOLERANCE
    ).fit(vectors)
    if model.summary.numIterations >= NEWTON_STEPS:
        # Full Newton steps can overshoot on extreme values; fall back to L-BFGS with line search.
        model = LogisticRegression(regParam=ridge, tol=TOLERANCE**2).fit(vectors)
    return model.intercept, model.coefficients.toArray().tolist()
