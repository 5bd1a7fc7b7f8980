"""Forecasts of issued principal per client batch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.times import timestamp_literal, month_number
from loanbook.reports.defaults import status_totals

MIN_MONTHS = 3


def issuance_forecast(
    borrowers: DataFrame, loans: DataFrame, first_month: date, horizon: int = 6
) -> DataFrame:
    """Extrapolate each batch's exponential trend for ``horizon`` months from ``first_month``.

    The trend is a log-linear least-squares fit to earlier monthly totals. Batches with fewer than
    three months of positive totals are excluded.
    """
    history = loans.filter(F.col("created_at") < timestamp_literal(first_month))
    origin = F.lit(first_month)
    month_offset = month_number(
        F.make_date("years", "months", F.lit(1))
    ) - month_number(origin)
    log_amount = F.log("issued_amount")
    return (
        status_totals(borrowers, history, ["batch", "years", "months"])
        .filter(F.col("issued_amount") > 0)
        .groupBy("batch")
        .agg(
            F.regr_slope(log_amount, month_offset).alias("slope"),
            F.regr_intercept(log_amount, month_offset).alias("level"),
            F.count("*").alias("months_used"),
        )
        .filter(F.col("months_used") >= MIN_MONTHS)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .select(
            "batch",
            F.add_months(origin, "ahead").alias("month_start"),
            F.exp(F.col("level") + F.col("slope") * F.col("ahead")).alias(
                "forecast_amount"
            ),
            F.exp(12 * F.col("slope")).alias("yearly_factor"),
            "months_used",
        )
    )
