"""Stratified random sampling of loans for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.times import issue_year
from loanbook.workspace import materialize_as_parquet

# Each stratum is split into 2**14 buckets by the leading bits of the loan id hash.
BUCKET_BITS = 14


def draw_stratified_sample(
    loans: DataFrame, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` loans from each issue year and status.

    Loan ids are hashed with ``seed`` and the lowest hashes in each stratum are selected, so the
    sample is independent of row order. Per-bucket counts determine which hash buckets are needed
    to fill the quota. Only those buckets are shuffled, and each is sorted separately.
    """
    loan_hash = F.xxhash64(F.lit(seed), "loan_id")
    bucketed_loans = loans.select(
        "loan_id",
        F.struct(issue_year(), "status").alias("stratum"),
        F.shiftright(loan_hash, 64 - BUCKET_BITS).alias("slice"),
    )
    stratum_window = Window.partitionBy("stratum")
    selected_buckets = (
        bucketed_loans.groupBy("stratum", "slice")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("quota", F.ceil(F.col("stratum_size") / one_in))
        .withColumn(
            "lower",
            F.sum("count").over(stratum_window.orderBy("slice")) - F.col("count"),
        )
        .filter(F.col("lower") < F.col("quota"))
    )
    bucket_window = Window.partitionBy("stratum", "slice").orderBy(loan_hash, "loan_id")
    weight = F.col("stratum_size") / F.col("quota")
    return (
        bucketed_loans.join(
            materialize_as_parquet(selected_buckets), ["stratum", "slice"]
        )
        .withColumn("place", F.col("lower") + F.row_number().over(bucket_window))
        .filter(F.col("place") <= F.col("quota"))
        .select("loan_id", "stratum.*", "stratum_size", weight.alias("weight"))
    )
