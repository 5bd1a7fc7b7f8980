"""Job entry points that fit each model on the loan book in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.times import first_of_month
from loanbook.models import credit_terms, forecast, repayment
from loanbook.models.features import build_loan_features
from loanbook.models.segments import build_borrowing_features, segment_clients
from loanbook.policy import resolve_business_time
from loanbook.sources.book import Book
from loanbook.workspace import checkpoint

# Score loans from the current month and the previous six; train on older loans.
PREDICTED_MONTHS = 6


def _load_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    book = Book(spark, data_dir)
    return checkpoint(build_loan_features(book.borrowers, book.loans))


def _score_recent_loans(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    cutoff = first_of_month(as_of, -PREDICTED_MONTHS)
    return repayment.predict_default_probabilities(
        _load_loan_features(spark, data_dir), cutoff
    )


def default_probability_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Predict each recent loan's default probability from features known at issuance."""
    as_of = resolve_business_time(as_of)
    return _score_recent_loans(spark, data_dir, as_of).select(
        "loan_id", "user_id", "default_probability"
    )


def default_model_calibration(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compare predicted and observed default rates for recent loans, by probability band."""
    as_of = resolve_business_time(as_of)
    return repayment.compute_calibration(
        _score_recent_loans(spark, data_dir, as_of), as_of
    )


def days_to_repay_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Predict the days until each recent loan is repaid and its principal can be lent again."""
    as_of = resolve_business_time(as_of)
    cutoff = first_of_month(as_of, -PREDICTED_MONTHS)
    return repayment.predict_days_to_repay(_load_loan_features(spark, data_dir), cutoff)


def default_risk_drivers(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Estimate the effect of interest rate on default, controlling for limit and utilisation."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return repayment.estimate_default_risk_effects(book.borrowers, book.loans, as_of)


def client_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Segment approved clients by borrowing frequency, volume and repayment speed."""
    book = Book(spark, data_dir)
    return segment_clients(
        build_borrowing_features(book.borrowers, book.loans), segments, seed
    )


def issuance_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    months: int = 6
) -> DataFrame:
    """Forecast issued principal per batch from the current month, assuming its trend continues."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return forecast.issuance_forecast(
        book.borrowers, book.loans, first_of_month(as_of), months
    )


def credit_terms_recommendation(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return limit and rate update requests that lower default risk without reducing profit."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return credit_terms.recommend_terms(
        book.borrowers, book.loans, book.loan_events, as_of
    )
