"""Approximate statistics that use fixed-size sketches to avoid sorting the full loan book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import count_at_most, has_status
from loanbook.functions.money import exact_sum, round_two_places
from loanbook.functions.times import elapsed_days, month_start
from loanbook.operators.joins import lookup_join
from loanbook.policy import PAID
from loanbook.reports.timeline import cash_movements

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

PERCENTILES = (25, 50, 75, 90, 99)
NUM_QUANTILES = 1_000


def estimate_active_clients(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct clients who borrowed or paid per month, per year and overall.

    Builds one HyperLogLog sketch per event kind and month, then merges the sketches for the yearly
    and overall estimates.
    """
    monthly_sketches = (
        cash_movements(events)
        .groupBy("kind", month_start("ts").alias("month"))
        .agg(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("clients"))
    )
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        monthly_sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("kind", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("active_clients"))
    )


def estimate_loan_quantiles(
    borrowers: DataFrame, loans: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of loan amount and days to repay for each client batch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        lookup_join(
            loans, borrowers.select("user_id", "batch"), "user_id", spread_by="loan_id"
        )
        .withColumn("days_to_repay", elapsed_days("created_at", "paid_at"))
        .unpivot("batch", ["loan_amount", "days_to_repay"], "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("batch", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            "batch",
            "measure",
            "value_count",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("batch", "measure", "percentile", "value_count", "estimate")
    )


def estimate_client_percentiles(loans: DataFrame) -> DataFrame:
    """Estimate the percentile rank by total amount repaid for each client with a paid loan.

    Ranks are based on 1,000 quantile boundaries, so a single outlier does not compress the other
    values as it would with min-max scaling.
    """
    totals = (
        loans.filter(has_status(PAID) & F.col("amount_paid").isNotNull())
        .groupBy("user_id")
        .agg(round_two_places(exact_sum("amount_paid")).alias("total_paid_amount"))
    )
    probabilities_sql = ", ".join(
        f"{i / NUM_QUANTILES}D" for i in range(1, NUM_QUANTILES + 1)
    )
    boundaries = F.percentile_approx(
        "total_paid_amount", F.expr(f"array({probabilities_sql})"), QUANTILE_ACCURACY
    )
    quantile_rank = count_at_most(
        F.col("scale"), NUM_QUANTILES, F.col("total_paid_amount")
    )
    return (
        totals.withColumn("scale", totals.agg(boundaries.alias("scale")).scalar())
        .withColumn("percentile", quantile_rank * 100 / NUM_QUANTILES)
        .drop("scale")
    )
