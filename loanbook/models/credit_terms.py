"""Credit limit and interest rate recommendations for each client.

The default model scores a client's next loan over a small grid of candidate terms. Among those with
no higher risk and no lower expected profit than the current terms, the lowest-risk one expected to
at least break even is proposed. If there is none, the one with the smallest loss is proposed.

The model is trained on terms that were not randomly assigned, so it may overstate the effect of
changing them. Adjustments are therefore small, and proposals should be piloted on a subset first.
"""

from datetime import datetime
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.changes.requests import PRECONDITION_COLUMN
from loanbook.functions.columns import has_kind, has_status
from loanbook.functions.money import exact_sum, term_interest_fraction, ratio
from loanbook.functions.times import timestamp_literal
from loanbook.models.features import (
    build_client_features,
    build_loan_features,
    risk_features,
    term_features,
)
from loanbook.models.linear import LinearModel, probability
from loanbook.models.repayment import fit_default_model, is_matured
from loanbook.policy import APPROVED, DEFAULT, PAYMENT, STANDARD_TERMS, UPDATE
from loanbook.workspace import checkpoint

LIMIT_FACTORS = (0.8, 0.9, 1.0, 1.1)
RATE_STEPS = (-10, -5, 0, 5, 10)

# Assumed credit utilisation for clients with no loan history.
DEFAULT_LIMIT_UTILISATION = 0.5


def compute_recovery_rate(
    loans: DataFrame, events: DataFrame, as_of: datetime
) -> float:
    """Return ledger payments on defaulted loans as a fraction of the amount due."""
    payments = (
        events.filter(has_kind(PAYMENT) & (F.col("ts") <= timestamp_literal(as_of)))
        .select("event_id", "loan_id", "amount")
        .distinct()
        .groupBy("loan_id")
        .agg(exact_sum("amount").alias("received"))
    )
    defaulted = loans.filter(
        is_matured(as_of) & has_status(DEFAULT) & (F.col("due_amount") > 0)
    )
    recovery_expr = ratio(F.sum("received"), exact_sum("due_amount"))
    (recovery_rate,) = (
        defaulted.join(payments, "loan_id", "left").agg(recovery_expr).first()
    )
    return min(max(recovery_rate or 0.0, 0.0), 1.0)


def recommend_terms(
    borrowers: DataFrame, loans: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return update requests for eligible clients whose terms can be improved.

    Excludes clients who are not approved, have defaulted, or have no limit or rate.
    """
    model = fit_default_model(
        checkpoint(build_loan_features(borrowers, loans).filter(is_matured(as_of)))
    )
    has_terms = (F.col("credit_limit") > 0) & F.col("interest_rate").isNotNull()
    clients = build_client_features(
        borrowers.filter(has_status(APPROVED) & has_terms), loans, as_of
    )
    clients = clients.filter(F.col("defaults") == 0)
    return to_update_requests(
        choose_terms(clients, model, compute_recovery_rate(loans, events, as_of)), as_of
    )


def choose_terms(clients: DataFrame, model: LinearModel, recovery: float) -> DataFrame:
    """Return each client's ``current`` and ``proposed`` terms, with risk and expected profit.

    Utilisation is assumed to stay the same under a new limit. Risk is still measured against the
    old limit, which is a proxy for repayment capacity: raising the limit does not make a client
    less likely to default.
    """
    amount = F.col("loan_amount")
    rate = F.col("interest_rate").cast("double")
    expected_amount = F.coalesce(
        "usual_amount", F.col("credit_limit") * DEFAULT_LIMIT_UTILISATION
    )
    adjustable_features = term_features(amount, rate)
    fixed_features = {
        name: value
        for name, value in risk_features().items()
        if name not in adjustable_features
    }

    def score_offer(adjustment: Column) -> Column:
        new_amount = amount * adjustment.factor
        new_rate = rate + adjustment.step
        terms_log_odds = model.contribution(term_features(new_amount, new_rate))
        risk = probability(F.col("own_log_odds") + terms_log_odds)
        # Structs compare in field order: lowest risk first, with ties broken by smallest change.
        return F.struct(
            risk.alias("risk"),
            (F.abs(adjustment.factor - 1) + F.abs(adjustment.step) / 100).alias(
                "change"
            ),
            _expected_profit(new_amount, new_rate, risk, recovery).alias("earning"),
            F.ceil(F.col("credit_limit") * adjustment.factor)
            .cast("double")
            .alias("credit_limit"),
            new_rate.alias("interest_rate"),
        )

    adjustments = F.array(
        *starmap(_terms_adjustment, product(LIMIT_FACTORS, RATE_STEPS))
    )
    adjustment = F.col("move")
    offer, current = F.col("offer"), F.col("current")
    is_acceptable = (offer.earning >= current.earning) & (offer.risk <= current.risk)
    min_risk_offer = F.min(F.when(is_acceptable & (offer.earning >= 0), offer))
    min_loss_offer = F.max_by(offer, F.when(is_acceptable, offer.earning))
    return (
        clients.withColumns(
            {
                "loan_amount": expected_amount,
                "own_log_odds": model.predict(fixed_features),
            }
        )
        .withColumn("current", score_offer(_terms_adjustment(1.0, 0)))
        .withColumn("move", F.explode(adjustments))
        .filter((adjustment.step == 0) | (rate + adjustment.step > 0))
        .withColumn("offer", score_offer(adjustment))
        .groupBy("user_id")
        .agg(
            F.first("current").alias("current"),
            F.coalesce(min_risk_offer, min_loss_offer).alias("proposed"),
        )
    )


def to_update_requests(proposals: DataFrame, as_of: datetime) -> DataFrame:
    """Convert changed terms to the client request schema, followed by supporting metrics.

    The request id is a negative hash of the client and ``as_of``, so reruns produce identical
    requests and ids never collide with those issued to callers. When applied via ``requests_dir``,
    the ``only_if_status`` precondition rejects the request if the client has since been denied.
    """
    requested_at = timestamp_literal(as_of)
    return proposals.filter(F.col("proposed.change") > 0).select(
        F.xxhash64("user_id", requested_at)
        .bitwiseOR(F.lit(-(2**63)))
        .alias("request_id"),
        F.lit(UPDATE).alias("op"),
        requested_at.alias("requested_at"),
        "user_id",
        F.lit(APPROVED).alias("status"),
        F.lit(None).cast("int").alias("batch"),
        "proposed.credit_limit",
        "proposed.interest_rate",
        F.lit(None).cast("string").alias("denied_reason"),
        F.lit(APPROVED).alias(PRECONDITION_COLUMN),
        F.col("current.credit_limit").alias("current_credit_limit"),
        F.col("current.interest_rate").alias("current_interest_rate"),
        F.col("current.risk").alias("current_default_probability"),
        F.col("proposed.risk").alias("default_probability"),
        F.col("current.earning").alias("current_expected_earning"),
        F.col("proposed.earning").alias("expected_earning"),
    )


def _terms_adjustment(factor: float, step: int) -> Column:
    return F.struct(F.lit(factor).alias("factor"), F.lit(step).alias("step"))


def _expected_profit(
    amount: Column, rate: Column, risk: Column, recovery: float
) -> Column:
    """Return the expected repayment on a loan, net of principal and tax."""
    cost_factor = 1 + STANDARD_TERMS.tax_share
    due_factor = cost_factor + term_interest_fraction(rate, STANDARD_TERMS)
    return amount * (due_factor * (1 - risk * (1 - recovery)) - cost_factor)
