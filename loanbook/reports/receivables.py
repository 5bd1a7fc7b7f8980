"""Receivables reports: aging, expected credit loss, collections forecast and contact list."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import has_status
from loanbook.functions.money import (
    exact_sum,
    zero_if_null,
    outstanding_balance,
    percent,
    sum_or_zero,
    round_two_places,
)
from loanbook.functions.times import elapsed_days, timestamp_literal, whole_days
from loanbook.operators.joins import lookup_join
from loanbook.policy import DEFAULT, ONGOING, PAID
from loanbook.reports.vintages import repayment_survival

BAND_DAYS = 30
FIRST_BAND, LAST_BAND = -3, 12


def aging(borrowers: DataFrame, loans: DataFrame, as_of: datetime) -> DataFrame:
    """Sum unpaid balances by client batch and 30-day aging band; negative bands are not yet due."""
    band = F.floor(elapsed_days("due_at", timestamp_literal(as_of)) / BAND_DAYS).cast(
        "int"
    )
    clamped_band = F.when(band < FIRST_BAND, FIRST_BAND).when(
        band > LAST_BAND, LAST_BAND
    )
    return (
        loans.filter(has_status(ONGOING, DEFAULT))
        .groupBy("user_id", clamped_band.otherwise(band).alias("age_band"))
        .agg(
            F.count("*").alias("loans"),
            exact_sum(outstanding_balance()).alias("unpaid"),
        )
        .join(borrowers.select("user_id", "batch"), "user_id")
        .groupBy("batch", "age_band")
        .agg(
            F.sum("loans").alias("loan_count"),
            F.count("*").alias("client_count"),
            round_two_places(F.sum("unpaid")).alias("unpaid_amount"),
        )
    )


def expected_credit_loss(
    borrowers: DataFrame, loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate losses on ongoing loans from matured loans with the same batch and interest rate."""
    is_ongoing = has_status(ONGOING)
    is_matured = has_status(PAID, DEFAULT) & (
        F.col("due_at") <= timestamp_literal(as_of)
    )
    aggregations = {
        "ongoing_cnt": F.count_if(is_ongoing),
        "ongoing_due": sum_or_zero(F.when(is_ongoing, F.col("due_amount"))),
        "matured_cnt": F.count_if(is_matured),
        "matured_due": sum_or_zero(F.when(is_matured, F.col("due_amount"))),
        "lost": sum_or_zero(
            F.when(is_matured & has_status(DEFAULT), outstanding_balance())
        ),
    }
    return (
        loans.filter(is_ongoing | is_matured)
        .groupBy("user_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(borrowers.select("user_id", "batch", "interest_rate"), "user_id")
        .groupBy("batch", "interest_rate")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .filter(F.col("ongoing_cnt") > 0)
        .withColumn("ongoing_due", F.col("ongoing_due").cast("double"))
        .withColumn("loss_rate", percent("lost", "matured_due"))
        .withColumn("expected_loss", F.col("loss_rate") / 100 * F.col("ongoing_due"))
        .drop("lost", "matured_due")
    )


def collections_forecast(
    borrowers: DataFrame, loans: DataFrame, as_of: datetime, weeks: int
) -> DataFrame:
    """Forecast the weekly repayment count and amount collected for ongoing loans.

    Each loan is assumed to follow its batch's survival curve from its current age and to pay
    its full balance on the repayment day. The share still unpaid at the end of the curve is
    treated as uncollectible. Loans with the same batch and age share a forecast, so they are
    aggregated before being exploded into daily rows.
    """
    as_of_ts = timestamp_literal(as_of)
    is_unpaid = F.col("paid_at").isNull() | (F.col("paid_at") > as_of_ts)
    ongoing = loans.filter(
        has_status(ONGOING) & is_unpaid & (F.col("created_at") <= as_of_ts)
    )
    cohorts = (
        lookup_join(
            ongoing,
            borrowers.select("user_id", "batch"),
            "user_id",
            spread_by="loan_id",
        )
        .groupBy("batch", whole_days("created_at", as_of_ts).alias("age_now"))
        .agg(
            F.count("*").alias("loans"),
            exact_sum(outstanding_balance()).cast("double").alias("balance"),
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks * 7 - 1))))
        .withColumn("age_days", F.col("age_now") + F.col("ahead"))
    )
    join_key = F.struct("batch", "age_days").alias("point")
    hazards = repayment_survival(borrowers, loans, as_of).select(
        join_key, (F.col("repaid") / F.col("at_risk")).alias("hazard")
    )
    prior_days_window = Window.partitionBy("batch", "age_now").orderBy("ahead")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    survival_prob = F.coalesce(
        F.product(1 - F.col("hazard")).over(prior_days_window), F.lit(1.0)
    )
    week_start = F.date_add(F.lit(as_of.date()), F.col("ahead") - F.col("ahead") % 7)
    return (
        cohorts.select("*", join_key)
        .join(hazards, "point", "left")
        .withColumn("chance", survival_prob * zero_if_null("hazard"))
        .groupBy(week_start.alias("week_start"))
        .agg(
            F.sum(F.col("chance") * F.col("loans")).alias("expected_loans"),
            F.sum(F.col("chance") * F.col("balance")).alias("expected_amount"),
        )
    )


def defaulted_loans_with_contacts(
    loans: DataFrame, user_details: DataFrame
) -> DataFrame:
    """Return all defaulted loans for collections, with the client's name and address if known."""
    contacts = user_details.select("user_id", "user_name", "user_address")
    defaulted = loans.filter(has_status(DEFAULT))
    return lookup_join(
        defaulted, contacts, "user_id", "left", spread_by="loan_id"
    ).select("loan_id", *contacts.columns, "due_at", "due_amount", "amount_paid")
