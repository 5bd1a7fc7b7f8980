"""Client segmentation by borrowing and repayment behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import has_status
from loanbook.functions.money import exact_sum
from loanbook.functions.times import elapsed_days
from loanbook.parallel import run_in_parallel
from loanbook.policy import APPROVED, PAID
from loanbook.workspace import checkpoint

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
NUM_RESTARTS = 3
MAX_ITERATIONS = 30
# Iteration ends when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def build_borrowing_features(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate repaid loans per approved client: count, total principal and mean days to repay."""
    is_valid = (F.col("loan_amount") > 0) & (F.col("paid_at") >= F.col("created_at"))
    return (
        loans.filter(has_status(PAID) & is_valid)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("loan_count"),
            exact_sum("loan_amount").cast("double").alias("total_loan_amount"),
            F.avg(elapsed_days("created_at", "paid_at")).alias("avg_days"),
        )
        .join(borrowers.filter(has_status(APPROVED)).select("user_id"), "user_id")
    )


def segment_clients(
    features_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of :func:`build_borrowing_features`.

    Segments are numbered from 1 by ascending loan volume. Counts and amounts are log-transformed
    because they are heavily skewed, and all three features are standardised for equal weighting.
    """
    features_df = checkpoint(features_df)
    features = [F.log("total_loan_amount"), F.log("loan_count"), F.col("avg_days")]
    stats = features_df.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    scaled = [
        F.coalesce((col - mean) / stddev, F.lit(0.0))
        for col, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return features_df.withColumn("segment", F.lit(1))
    vectors = features_df.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit_kmeans(run_seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=run_seed,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
        ).fit(vectors)

    models = run_in_parallel(
        features_df.sparkSession, fit_kmeans, range(seed, seed + NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segment = F.get(segment_ids, "prediction").alias("segment")
    return best_model.transform(vectors).select(*features_df.columns, segment)
