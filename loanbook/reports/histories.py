"""Reports computed over each client's chronological history.

A single client can account for a large share of the loan book, so these reports use skew-aware
ordered scans instead of standard window functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.changes.requests import get_valid_updates
from loanbook.functions.columns import has_kind, has_status
from loanbook.functions.money import (
    to_decimal,
    exact_sum,
    zero_if_null,
    ratio,
    sum_or_zero,
    round_two_places,
)
from loanbook.functions.times import days, elapsed_days
from loanbook.operators.keyed import union_all
from loanbook.operators.scans import (
    SkewAwareWindow,
    count_before,
    max_before,
    next_row,
    previous_row,
    scan,
    sum_before,
)
from loanbook.policy import DEFAULT, ISSUED
from loanbook.reports.defaults import default_rate
from loanbook.reports.timeline import cash_movements

CLIENT_KEY = ["user_id"]
ISSUE_ORDER = ["created_at", "loan_id"]

ROLLOVER_DAYS = 1


def client_statements(events: DataFrame) -> DataFrame:
    """Number each client's disbursements and repayments by time and add the running net amount lent."""
    amount = zero_if_null("amount")
    signed_amount = (
        F.when(has_kind(ISSUED), amount).otherwise(0 - amount).alias("movement")
    )
    transactions = cash_movements(events).select(
        "event_id", "user_id", "loan_id", "ts", signed_amount
    )
    statement_lines = SkewAwareWindow(
        transactions, CLIENT_KEY, ["ts", "event_id"]
    ).scan(
        transactions.distinct(),
        lines_before=count_before(),
        net_before=sum_before(to_decimal("movement")),
    )
    return statement_lines.select(
        "event_id",
        "user_id",
        "loan_id",
        "ts",
        (F.col("lines_before") + 1).alias("line_no"),
        "movement",
        round_two_places(F.col("net_before") + to_decimal("movement")).alias(
            "net_lent"
        ),
    )


def repeat_borrowing_risk(loans: DataFrame, max_loan_number: int = 10) -> DataFrame:
    """Compute default rate, average amount and average days between loans by loan sequence number.

    Loans are numbered per client. The ``max_loan_number`` bucket also includes all later loans.
    """
    numbered_loans = scan(
        loans.dropna(subset="created_at"),
        CLIENT_KEY,
        ISSUE_ORDER,
        earlier=count_before(),
        previous=previous_row("created_at"),
    )
    loan_number = F.least(F.col("earlier") + 1, F.lit(max_loan_number)).cast("int")
    return (
        numbered_loans.groupBy(loan_number.alias("loan_number"))
        .agg(
            F.count("*").alias("loan_issued"),
            F.count_if(has_status(DEFAULT)).alias("default_cnt"),
            ratio(exact_sum("loan_amount"), F.count("loan_amount")).alias(
                "avg_loan_amount"
            ),
            F.avg(elapsed_days("previous.created_at", "created_at")).alias(
                "avg_gap_days"
            ),
        )
        .select(
            "loan_number",
            "loan_issued",
            "default_cnt",
            default_rate(),
            "avg_loan_amount",
            "avg_gap_days",
        )
    )


def rollover_chains(loans: DataFrame) -> DataFrame:
    """Find chains of two or more loans, each issued within a day after the previous one was repaid.

    These clients appear to repay on time but effectively remain in debt.
    """
    dated_loans = loans.dropna(subset="created_at")
    client_window = SkewAwareWindow(dated_loans, CLIENT_KEY, ISSUE_ORDER)
    with_adjacent = client_window.scan(
        dated_loans, previous=previous_row("paid_at"), next=next_row("created_at")
    )
    is_rollover = _is_rollover(F.col("previous.paid_at"), F.col("created_at"))
    next_is_rollover = _is_rollover(F.col("paid_at"), F.col("next.created_at"))
    chain_loans = with_adjacent.filter(is_rollover | next_is_rollover).withColumn(
        "ends_chain", ~next_is_rollover
    )
    with_chain_id = client_window.scan(
        chain_loans, chain=sum_before(F.col("ends_chain").cast("int"))
    )
    return (
        with_chain_id.groupBy("user_id", "chain")
        .agg(
            F.min(F.struct(*ISSUE_ORDER)).alias("first"),
            F.max(F.struct(*ISSUE_ORDER, "status")).alias("last"),
            F.count("*").alias("loan_count"),
            sum_or_zero("loan_amount").cast("double").alias("total_loan_amount"),
        )
        .select(
            F.col("first.loan_id").alias("first_loan_id"),
            "user_id",
            F.col("last.loan_id").alias("last_loan_id"),
            "loan_count",
            F.col("first.created_at").alias("started_at"),
            "total_loan_amount",
            F.col("last.status").alias("last_status"),
        )
    )


def _is_rollover(repaid_at: Column, borrowed_at: Column) -> Column:
    in_rollover_period = borrowed_at.between(repaid_at, repaid_at + days(ROLLOVER_DAYS))
    return F.coalesce(in_rollover_period, F.lit(False))


def loans_with_rate_at_issue(
    borrowers: DataFrame, loans: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return loans of known clients with the latest interest rate requested as of issuance.

    This as-of join unions the stored rate, rate updates and loans into one timeline per client.
    Each loan takes the latest preceding rate, which avoids materialising loan-update pairs.
    """
    stored_rates = borrowers.select("user_id", "interest_rate", F.lit(0).alias("step"))
    rate_updates = get_valid_updates(requests).select(
        "user_id",
        "interest_rate",
        F.col("requested_at").alias("at"),
        F.lit(1).alias("step"),
        F.col("request_id").alias("id"),
    )
    issue_events = loans.withColumns(
        {"at": loans.created_at, "step": F.lit(2), "id": loans.loan_id}
    )
    order_cols = ["at", "step", "id"]
    is_loan = F.col("step") == 2
    timeline = SkewAwareWindow(
        union_all([issue_events, stored_rates, rate_updates]), CLIENT_KEY, order_cols
    ).scan(
        union_all([issue_events, stored_rates, rate_updates.distinct()]),
        is_client=max_before(F.col("step") == 0),
        terms=max_before(F.when(~is_loan, F.struct(*order_cols, "interest_rate"))),
    )
    rate_at_issue = F.col("terms.interest_rate").alias("rate_at_issue")
    return timeline.filter(is_loan & F.col("is_client")).select(
        *loans.columns, rate_at_issue
    )


def default_rate_by_rate_at_issue(
    borrowers: DataFrame, loans: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute default rates by interest rate at issuance, so later repricing does not affect them."""
    return (
        loans_with_rate_at_issue(borrowers, loans, requests)
        .groupBy("rate_at_issue")
        .agg(
            F.count("*").alias("loan_issued"),
            F.count_if(has_status(DEFAULT)).alias("default_cnt"),
        )
        .select("*", default_rate())
    )
