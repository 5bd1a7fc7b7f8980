"""Tests that approximate and randomised results are within error bounds of the exact results."""

import math
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from loanbook.audits.sampling import draw_stratified_sample
from tests.helpers import collect_rows


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    loans_df = spark.range(100_000).select(
        F.col("id").alias("loan_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit("paid").alias("status"),
    )

    def sample_loan_ids(df, seed):
        return {
            loan_id
            for (loan_id,) in collect_rows(
                draw_stratified_sample(df, seed=seed), "loan_id"
            )
        }

    sampled_ids = sample_loan_ids(loans_df, seed=1)
    assert sampled_ids == sample_loan_ids(loans_df.repartition(5), seed=1)
    assert len(sampled_ids & sample_loan_ids(loans_df, seed=2)) < 100
    assert abs(
        sum(loan_id < 50_000 for loan_id in sampled_ids) - 1_000
    ) <= 2.5 * math.sqrt(2_000)
