"""Job entry points for portfolio reports. Each job reads the loan book from ``data_dir``."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.times import first_of_month
from loanbook.operators.spans import Period
from loanbook.policy import HISTORY_START, LOOKBACK_DAYS, resolve_business_time
from loanbook.reports import (
    clients,
    defaults,
    estimates,
    histories,
    issuance,
    links,
    receivables,
    timeline,
    vintages,
)
from loanbook.sources.book import Book
from loanbook.workspace import checkpoint

# Loans issued in the current month or the previous two may not have matured yet.
MONTHS_TO_MATURE = 2


def _load_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return issuance.monthly_totals(Book(spark, data_dir).loans)


def _load_status_totals(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    book = Book(spark, data_dir)
    return defaults.status_totals(book.borrowers, book.loans, by)


def monthly_issuance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, principal and expected earnings per issue month."""
    return issuance.monthly_issuance(_load_monthly_totals(spark, data_dir))


def best_issuance_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak issuance months by principal and by loan count."""
    return issuance.best_issuance_month(_load_monthly_totals(spark, data_dir))


def issuance_series(
    spark: SparkSession, data_dir: str, *, unit: int = issuance.CHART_UNIT
) -> DataFrame:
    """Return monthly issuance, labelled and scaled for charting."""
    return issuance.issuance_series(_load_monthly_totals(spark, data_dir), unit)


def monthly_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised earnings, defaulted amounts and principal growth per issue month."""
    return issuance.monthly_profitability(_load_monthly_totals(spark, data_dir))


def matured_profitability(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute profitability for issue months whose loans have matured."""
    as_of = resolve_business_time(as_of)
    cutoff_date = first_of_month(as_of, -MONTHS_TO_MATURE)
    return issuance.matured_profitability(
        _load_monthly_totals(spark, data_dir), cutoff_date
    )


def yearly_growth(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute year-over-year principal growth for completed years."""
    as_of = resolve_business_time(as_of)
    return issuance.yearly_growth(_load_monthly_totals(spark, data_dir), as_of.year)


def yearly_issuance(
    spark: SparkSession, data_dir: str, *, unit: int = issuance.CHART_UNIT
) -> DataFrame:
    """Return principal issued per year, scaled for charting."""
    return issuance.yearly_issuance(_load_monthly_totals(spark, data_dir), unit)


def yearly_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise paid, defaulted and ongoing loans per issue year."""
    return defaults.status_summary(_load_status_totals(spark, data_dir, "years"))


def batch_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise paid, defaulted and ongoing loans per client batch, by count and by principal."""
    return defaults.adherence(_load_status_totals(spark, data_dir, "batch"))


def best_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client batch with the lowest default rate, including ties."""
    return defaults.lowest_default_rate(_load_status_totals(spark, data_dir, "batch"))


def default_rate_by_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by the client's current interest rate."""
    return defaults.default_rates(_load_status_totals(spark, data_dir, "interest_rate"))


def default_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by client batch."""
    return defaults.default_rates(_load_status_totals(spark, data_dir, "batch"))


def default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by issue month."""
    return defaults.default_rates(
        _load_status_totals(spark, data_dir, "years", "months")
    )


def default_rate_by_month_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by issue month and batch to separate batch effects from seasonality."""
    return defaults.default_rates(
        _load_status_totals(spark, data_dir, "years", "months", "batch")
    )


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by year, batch and interest rate, with all subtotals for drill-down."""
    book = Book(spark, data_dir)
    return defaults.default_rate_cube(book.borrowers, book.loans)


def default_rate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether default rates differ significantly across interest rates and across batches."""
    totals = _load_status_totals(spark, data_dir, "interest_rate", "batch")
    return defaults.default_rate_significance(checkpoint(totals))


def default_rate_by_rate_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by the client's interest rate at issuance."""
    book = Book(spark, data_dir)
    requests = book.borrower_requests
    return histories.default_rate_by_rate_at_issue(book.borrowers, book.loans, requests)


def client_repayment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount repaid and repayment speed for each approved client."""
    book = Book(spark, data_dir)
    return clients.repayment_profile(book.borrowers, book.loans)


def client_scores(
    spark: SparkSession, data_dir: str, *, weights: dict | None = None
) -> DataFrame:
    """Return repayment scores from 0 to 1 for approved clients who have repaid, highest first.

    ``weights`` overrides any of ``amount`` (0.5), ``speed`` (0.3) and ``ratio`` (0.2).
    """
    profile = client_repayment_profile(spark, data_dir)
    return clients.scores(profile, clients.ScoreWeights(**(weights or {})))


def best_clients(
    spark: SparkSession, data_dir: str, *, top: int = 10, weights: dict | None = None
) -> DataFrame:
    """Return the ``top`` clients by repayment score."""
    return client_scores(spark, data_dir, weights=weights).limit(top)


def defaulter_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defaulter's outstanding balance on defaulted loans, largest first."""
    book = Book(spark, data_dir)
    return clients.defaulter_exposure(book.borrowers, book.loans)


def worst_clients(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` clients by outstanding balance on defaulted loans."""
    return defaulter_exposure(spark, data_dir).limit(top)


def loan_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's current loan eligibility, available credit and any rejection reason."""
    book = Book(spark, data_dir)
    return clients.loan_eligibility(book.borrowers, book.loans)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indebted clients by outstanding balance to measure exposure concentration."""
    return clients.exposure_concentration(Book(spark, data_dir).loans)


def score_backtest(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Backtest client scores from twelve months ago against subsequent defaults."""
    as_of = resolve_business_time(as_of)
    return clients.score_backtest(
        Book(spark, data_dir).loans, first_of_month(as_of, -12)
    )


def recent_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return a single-row summary of loans issued and repaid in the lookback window."""
    as_of = resolve_business_time(as_of)
    return timeline.recent_activity(Book(spark, data_dir).loans, as_of, lookback_days)


def rolling_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute rolling 7-day and 70-day issuance and repayment totals for each day in the period."""
    as_of = resolve_business_time(as_of)
    period = Period(since, as_of.date())
    return timeline.rolling_activity(
        Book(spark, data_dir).loans, period, (7, LOOKBACK_DAYS)
    )


def daily_open_book(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarise open and overdue loans, open principal and indebted clients per completed day."""
    as_of = resolve_business_time(as_of)
    period = Period(since, as_of.date() - timedelta(days=1))
    return timeline.daily_open_book(Book(spark, data_dir).loans, period)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cash outflows, inflows and the capital required to fund lending."""
    return timeline.monthly_cash_flow(Book(spark, data_dir).loan_events)


def status_roll_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute monthly roll rates of current and delinquent loans to paid or further past due."""
    as_of = resolve_business_time(as_of)
    return timeline.status_roll_rates(
        Book(spark, data_dir).loans, since, first_of_month(as_of, -1)
    )


def vintage_repayment_curves(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute cumulative collections for each monthly vintage at 30 to 180 days after issuance."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return vintages.repayment_curves(book.loans, book.loan_events, as_of)


def vintage_annual_return(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute annualised returns per matured vintage, accounting for repayment speed and defaults."""
    as_of = resolve_business_time(as_of)
    cutoff_date = first_of_month(as_of, -MONTHS_TO_MATURE)
    return vintages.annual_return(Book(spark, data_dir).loans, cutoff_date)


def repayment_survival(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute each batch's survival curve: the share of loans still unpaid by loan age."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return vintages.repayment_survival(book.borrowers, book.loans, as_of)


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and amount borrowed for each monthly cohort of new borrowers."""
    return vintages.cohort_retention(Book(spark, data_dir).loans)


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Summarise outstanding balances by batch and aging bucket relative to the due date."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return receivables.aging(book.borrowers, book.loans, as_of)


def expected_credit_loss(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Estimate the loss provision for ongoing loans from losses on comparable matured loans."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return receivables.expected_credit_loss(book.borrowers, book.loans, as_of)


def collections_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    weeks: int = 13,
) -> DataFrame:
    """Forecast weekly repayments on ongoing loans for cash flow planning."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return receivables.collections_forecast(book.borrowers, book.loans, as_of, weeks)


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's full account statement with a running balance."""
    return histories.client_statements(Book(spark, data_dir).loan_events)


def repeat_borrowing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, average amount and average days between loans by loan sequence number."""
    return histories.repeat_borrowing_risk(Book(spark, data_dir).loans)


def rollover_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of loans in which a client borrowed again within a day of repaying."""
    return histories.rollover_chains(Book(spark, data_dir).loans)


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone number and count defaulters per group."""
    book = Book(spark, data_dir)
    return links.find_linked_groups(book.user_details, book.loans)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients who borrowed or paid per month, per year and overall."""
    return estimates.estimate_active_clients(Book(spark, data_dir).loan_events)


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of loan amount and days to repay for each client batch."""
    book = Book(spark, data_dir)
    return estimates.estimate_loan_quantiles(book.borrowers, book.loans)


def approx_client_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank by total amount repaid for each client with a paid loan."""
    return estimates.estimate_client_percentiles(Book(spark, data_dir).loans)
