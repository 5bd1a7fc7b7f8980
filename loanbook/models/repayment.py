"""Models of loan default probability and time to repayment."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import has_status
from loanbook.functions.times import elapsed_days, timestamp_literal
from loanbook.models.features import risk_features
from loanbook.models.linear import LinearModel, fit, probability
from loanbook.operators.joins import lookup_join
from loanbook.policy import DEFAULT, PAID
from loanbook.reports.defaults import default_rate
from loanbook.workspace import checkpoint

# Just enough regularisation to stabilise the weights of nearly collinear features.
RIDGE_PENALTY = 0.005


def is_matured(as_of: datetime) -> Column:
    """Return whether a loan is due by ``as_of`` and is either paid or defaulted."""
    return has_status(PAID, DEFAULT) & (F.col("due_at") <= timestamp_literal(as_of))


def fit_default_model(loans: DataFrame) -> LinearModel:
    """Fit a logistic default model on the closed loans from ``build_loan_features``."""
    closed = loans.filter(has_status(PAID, DEFAULT))
    label = has_status(DEFAULT)
    return fit(
        closed,
        risk_features(),
        label,
        logistic=True,
        ridge=RIDGE_PENALTY,
        by_batch=True,
    )


def predict_default_probabilities(loans: DataFrame, cutoff: date) -> DataFrame:
    """Train on loans issued before ``cutoff`` and score those issued on or after it."""
    is_train = F.col("created_at") < timestamp_literal(cutoff)
    log_odds = fit_default_model(loans.filter(is_train)).predict(risk_features())
    return loans.filter(~is_train).withColumn(
        "default_probability", probability(log_odds)
    )


def compute_calibration(
    scored_loans: DataFrame, as_of: datetime, band_width: int = 5
) -> DataFrame:
    """Compare predicted and observed default rates, in percent, for matured loans.

    Each row covers a band of ``band_width`` percentage points starting at ``band_from``.
    """
    predicted_pct = F.col("default_probability") * 100
    band = F.floor(predicted_pct / band_width).cast("int") * band_width
    return (
        scored_loans.filter(is_matured(as_of))
        .groupBy(band.alias("band_from"))
        .agg(
            F.count("*").alias("loan_issued"),
            F.count_if(has_status(DEFAULT)).alias("default_cnt"),
            F.avg(predicted_pct).alias("predicted_rate"),
        )
        .select("*", default_rate())
    )


def predict_days_to_repay(loans: DataFrame, cutoff: date) -> DataFrame:
    """Train on repaid loans issued before ``cutoff`` and score all loans issued on or after it."""
    is_train = F.col("created_at") < timestamp_literal(cutoff)
    repaid = loans.filter(
        is_train & has_status(PAID) & (F.col("paid_at") >= F.col("created_at"))
    )
    features = risk_features()
    days_to_repay = elapsed_days("created_at", "paid_at")
    model = fit(
        repaid,
        features,
        days_to_repay,
        logistic=False,
        ridge=RIDGE_PENALTY,
        by_batch=True,
    )
    prediction = model.predict(features)
    return loans.filter(~is_train).select(
        "loan_id", "user_id", F.greatest(prediction, F.lit(0.0)).alias("predicted_days")
    )


def estimate_default_risk_effects(
    borrowers: DataFrame, loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate how interest rate, utilisation and credit limit affect the log odds of default.

    A joint fit controls for credit limits, which could confound a comparison by interest rate
    alone. The fit is unregularised, so the coefficients can be interpreted directly.
    """
    features = {
        "interest_rate": F.col("interest_rate") / 100,
        "limit_use": F.col("loan_amount") / F.col("credit_limit"),
        "log_limit": F.log("credit_limit"),
    }
    eligible = borrowers.filter(
        F.col("interest_rate").isNotNull() & (F.col("credit_limit") > 0)
    )
    joined = lookup_join(
        loans.filter(is_matured(as_of) & (F.col("loan_amount") > 0)),
        eligible.select("user_id", "interest_rate", "credit_limit"),
        "user_id",
        spread_by="loan_id",
    )
    joined = checkpoint(
        joined.select("status", "loan_amount", "interest_rate", "credit_limit")
    )
    model = fit(joined, features, has_status(DEFAULT), logistic=True)
    coefficients = {
        "intercept": model.intercept,
        **dict.fromkeys(features, 0.0),
        **model.weights,
    }
    rows = [
        F.struct(F.lit(term).alias("term"), F.lit(value).alias("coefficient"))
        for term, value in coefficients.items()
    ]
    return loans.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*rows)),
        F.lit(model.training_rows).cast("long").alias("loan_count"),
    )
