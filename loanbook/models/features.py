"""Point-in-time features for a loan and its client, as of loan issuance."""

from datetime import datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import has_status
from loanbook.functions.money import zero_if_null, ratio
from loanbook.functions.times import elapsed_days, timestamp_literal
from loanbook.operators.keyed import union_all
from loanbook.operators.scans import SkewAwareWindow, max_before, sum_before
from loanbook.policy import DEFAULT, STANDARD_TERMS

LOAN_COLUMNS = [
    "loan_id",
    "user_id",
    "created_at",
    "due_at",
    "paid_at",
    "status",
    "loan_amount",
]
CLIENT_ATTRIBUTES = ["batch", "credit_limit", "interest_rate"]
CREDIT_HISTORY_COLUMNS = ["loans_repaid", "days_taken", "due_dates_missed"]

# Number of repaid loans at which the ``experience`` feature reaches 0.5.
SEASONED_LOANS = 5


def build_loan_features(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Add client attributes and prior credit history to loans with an issue date and known client.

    To prevent target leakage, an outcome enters the history only once it is known, and is ordered
    after any issuance with the same timestamp.
    """

    def build_event(event_order: int, event_time: Column) -> Column:
        return F.struct(event_time.alias("at"), F.lit(event_order).alias("step"))

    outcomes = _outcome_events()
    event_times = [F.col("created_at"), *(event_time for event_time, _ in outcomes)]
    events = loans.select(
        *LOAN_COLUMNS, F.inline(F.array(*starmap(build_event, enumerate(event_times))))
    )
    running_totals = {
        name: sum_before(F.when(F.col("step") == event_order, value))
        for event_order, (_, increments) in enumerate(outcomes, 1)
        for name, value in increments.items()
    }
    clients = borrowers.select("user_id", F.struct(*CLIENT_ATTRIBUTES).alias("traits"))
    issuance_events = loans.withColumns({"at": event_times[0], "step": F.lit(0)})
    timeline = SkewAwareWindow(
        issuance_events, ["user_id"], ["at", "step", "loan_id"]
    ).scan(
        union_all([events.dropna(subset="at"), clients]),
        client=max_before("traits"),
        **running_totals,
    )
    issued_loans = timeline.filter((F.col("step") == 0) & F.col("client").isNotNull())
    return issued_loans.select(*LOAN_COLUMNS, "client.*", *CREDIT_HISTORY_COLUMNS)


def build_client_features(
    borrowers: DataFrame, loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Add credit history at ``as_of``, ``usual_amount`` and ``defaults`` to every client."""
    credit_history = loans.groupBy("user_id").agg(
        F.avg(F.when(F.col("loan_amount") > 0, F.col("loan_amount"))).alias(
            "usual_amount"
        ),
        F.count_if(has_status(DEFAULT)).alias("defaults"),
        *[
            F.sum(F.when(event_time < timestamp_literal(as_of), value)).alias(name)
            for event_time, increments in _outcome_events()
            for name, value in increments.items()
        ],
    )
    joined = borrowers.join(credit_history, "user_id", "left")
    return joined.withColumns(
        {name: zero_if_null(name) for name in [*CREDIT_HISTORY_COLUMNS, "defaults"]}
    )


def _outcome_events() -> list[tuple[Column, dict[str, Column]]]:
    """Return the event time and credit history increments for a repayment and a missed due date."""
    issued_at = F.col("created_at")
    due_at = F.col("due_at")
    paid_at = F.col("paid_at")
    repayment = {
        "loans_repaid": F.lit(1),
        "days_taken": elapsed_days(issued_at, paid_at),
    }
    missed_due_date = (due_at >= issued_at) & (paid_at.isNull() | (paid_at > due_at))
    return [
        (F.when(paid_at >= issued_at, paid_at), repayment),
        (F.when(missed_due_date, due_at), {"due_dates_missed": F.lit(1)}),
    ]


def term_features(loan_amount: Column, interest_rate: Column) -> dict[str, Column]:
    """Return the features the lender controls. Requires a ``credit_limit`` column."""
    return {
        "interest_rate": F.asinh(interest_rate / 100),
        "limit_use": F.asinh(ratio(loan_amount, "credit_limit")),
    }


def risk_features() -> dict[str, Column]:
    """Return model features derived from ``loan_amount``, client attributes and credit history.

    Each feature is bounded or log-scaled, which preserves ordering while preventing a data entry
    error or a very large account from dominating the fit. Short credit histories are shrunk
    toward a neutral prior.
    """
    repaid = F.col("loans_repaid")
    missed = F.col("due_dates_missed")
    terms_elapsed = F.col("days_taken") / STANDARD_TERMS.term_days
    return {
        **term_features(F.col("loan_amount"), F.col("interest_rate")),
        "log_limit": F.log("credit_limit"),
        "never_repaid": (repaid == 0).cast("double"),
        "experience": repaid / (repaid + SEASONED_LOANS),
        "missed_share": (missed + 0.5) / (missed + repaid + 4),
        "usual_days": F.asinh((terms_elapsed + 0.5) / (repaid + 1)),
    }
