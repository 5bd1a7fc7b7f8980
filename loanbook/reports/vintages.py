"""Vintage and cohort analysis: repayment curves, survival, retention and IRR."""

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import has_kind, has_status
from loanbook.functions.money import (
    exact_sum,
    zero_if_null,
    percent,
    sum_or_zero,
    round_two_places,
)
from loanbook.functions.times import (
    days,
    elapsed_days,
    timestamp_literal,
    month_from_number,
    month_number,
    month_start,
    whole_days,
)
from loanbook.operators.joins import lookup_join
from loanbook.policy import DEFAULT, PAID, PAYMENT

CURVE_AGES = (30, 60, 90, 120, 150, 180)

DAYS_IN_YEAR = 365
LOWEST_FACTOR, HIGHEST_FACTOR = 0.01, 100.0
SERIES_TERMS = 7
BISECTION_ITERATIONS = 56


def repayment_curves(
    loans: DataFrame,
    events: DataFrame,
    as_of: datetime,
    ages: tuple[int, ...] = CURVE_AGES,
) -> DataFrame:
    """Compute the share of each monthly vintage's amount due collected by each loan age in days.

    An age is reported only once the vintage's youngest possible loan has reached it.
    """
    issued = loans.dropna(subset="created_at").withColumn(
        "month_start", month_start("created_at")
    )
    payment_events = events.filter(has_kind(PAYMENT) & F.col("ts").isNotNull())
    payments = lookup_join(
        payment_events.select("event_id", "loan_id", "ts", "amount").distinct(),
        issued.select("loan_id", "created_at", "month_start"),
        "loan_id",
        spread_by="event_id",
        probe=payment_events,
    )

    def sum_collected(age: int) -> Column:
        return exact_sum(
            F.when(F.col("ts") <= F.col("created_at") + days(age), F.col("amount"))
        )

    curves = payments.groupBy("month_start").agg(
        F.array(*map(sum_collected, ages)).alias("curve")
    )
    vintages = issued.groupBy("month_start").agg(
        F.count("*").alias("loan_issued"),
        round_two_places(sum_or_zero("due_amount")).alias("total_due"),
    )
    return (
        vintages.join(curves, "month_start", "left")
        .select("*", F.posexplode(F.lit(list(ages))).alias("point", "age_days"))
        .filter(F.date_add(F.add_months("month_start", 1), "age_days") <= as_of.date())
        .withColumn(
            "collected", round_two_places(zero_if_null(F.get("curve", "point")))
        )
        .select("month_start", "age_days", "loan_issued", "total_due", "collected")
        .withColumn("collected_rate", percent("collected", "total_due"))
    )


def repayment_survival(
    borrowers: DataFrame, loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier share of loans still unpaid, by client batch and age in days.

    Unpaid loans are right-censored at their current age, so recent loans do not bias the estimate.
    """
    as_of_ts = timestamp_literal(as_of)
    has_valid_dates = F.col("paid_at").isNull() | (
        F.col("paid_at") >= F.col("created_at")
    )
    observed = lookup_join(
        loans.filter((F.col("created_at") <= as_of_ts) & has_valid_dates),
        borrowers.select("user_id", "batch"),
        "user_id",
        spread_by="loan_id",
    )
    duration = whole_days("created_at", F.least("paid_at", as_of_ts)).alias("age_days")
    batch_window = Window.partitionBy("batch")
    survival_rate = 1 - F.col("repaid") / F.col("at_risk")
    return (
        observed.groupBy("batch", duration)
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("paid_at") <= as_of_ts).alias("repaid"),
        )
        .withColumn(
            "at_risk", F.sum("ended").over(batch_window.orderBy(F.desc("age_days")))
        )
        .filter(F.col("repaid") > 0)
        .select("batch", "age_days", "at_risk", "repaid")
        .withColumn(
            "unpaid_share",
            F.product(survival_rate).over(batch_window.orderBy("age_days")),
        )
    )


def cohort_retention(loans: DataFrame) -> DataFrame:
    """Compute retention and loan volume by first-loan month and months since then."""
    client_months = (
        loans.dropna(subset="created_at")
        .groupBy("user_id", month_number("created_at").alias("month"))
        .agg(F.count("*").alias("loans"), sum_or_zero("loan_amount").alias("lent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    # Every client is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return (
        client_months.groupBy(
            month_from_number("cohort").alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_clients"),
            F.sum("loans").alias("loan_issued"),
            F.sum("lent").cast("double").alias("total_loan_amount"),
        )
        .withColumn("retention_rate", percent("active_clients", cohort_size))
    )


def annual_return(loans: DataFrame, issued_before: date) -> DataFrame:
    """Compute the annual return factor (1 + IRR) of paid and defaulted loans by issue month.

    The solver needs dozens of iterations, but the loans are scanned only once. Receipts are
    aggregated by whole days of duration, and a power series in the fractional day keeps the
    discounting accurate to double precision. Bisection then runs on those daily aggregates.
    """
    outlay = F.col("loan_amount") + F.col("tax")
    closed_at = F.coalesce("paid_at", "due_at")
    closed_loans = loans.filter(
        (F.col("created_at") < timestamp_literal(issued_before))
        & has_status(PAID, DEFAULT)
        & (outlay > 0)
        & (F.col("amount_paid") >= 0)
        & (closed_at > F.col("created_at"))
    ).select(
        month_start("created_at").alias("month_start"),
        outlay.alias("outlay"),
        "amount_paid",
        elapsed_days("created_at", closed_at).alias("duration"),
    )
    day_fraction = F.col("duration") - F.floor("duration")
    coefficients = [
        F.sum(F.col("amount_paid") * day_fraction**power) / math.factorial(power)
        for power in reversed(range(SERIES_TERMS))
    ]
    receipt = F.when(F.element_at("series", -1) > 0, F.struct("day", "series"))
    vintages = (
        closed_loans.groupBy("month_start", F.floor("duration").alias("day"))
        .agg(
            F.count("*").alias("loans"),
            exact_sum("outlay").alias("outlay"),
            F.array(*coefficients).alias("series"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum("outlay").cast("double").alias("total_outlay"),
            F.collect_list(receipt).alias("receipts"),
        )
    )
    factor = _solve_irr_factor(F.col("receipts"), F.col("total_outlay"))
    return vintages.withColumn("annual_factor", factor).drop("receipts")


def _present_value(receipts: Column, log_factor: Column) -> Column:
    exponent = -log_factor / DAYS_IN_YEAR

    def add_discounted_receipt(total: Column, receipt: Column) -> Column:
        intraday_value = F.aggregate(
            receipt.series, F.lit(0.0), lambda acc, c: acc * exponent + c
        )
        return total + intraday_value * F.exp(exponent * receipt.day)

    return F.aggregate(receipts, F.lit(0.0), add_discounted_receipt)


def _solve_irr_factor(receipts: Column, outlay: Column) -> Column:
    """Solve for 1 + IRR by bisection in log space; present value decreases as the factor grows."""
    low = math.log(LOWEST_FACTOR)
    high = math.log(HIGHEST_FACTOR)

    def bisect(lower_bound: Column, step: Column) -> Column:
        midpoint = lower_bound + (high - low) / 2**step
        return F.when(_present_value(receipts, midpoint) >= outlay, midpoint).otherwise(
            lower_bound
        )

    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS)), F.lit(low), bisect
    )
    min_pv, max_pv = (_present_value(receipts, F.lit(bound)) for bound in (high, low))
    return F.when(outlay.between(min_pv, max_pv), F.exp(root))
