"""Tests that validate the models on held-out loans and against NumPy reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from loanbook.catalog import SECTIONS
from loanbook.changes.requests import validate_requests, apply_requests
from loanbook.models import jobs
from loanbook.models.credit_terms import LIMIT_FACTORS, RATE_STEPS, choose_terms
from loanbook.models.features import (
    CREDIT_HISTORY_COLUMNS,
    CLIENT_ATTRIBUTES,
    risk_features,
)
from loanbook.models.linear import LinearModel
from loanbook.sources.book import Book
from tests.helpers import (
    AS_OF,
    assert_same_rows,
    at,
    connect_duckdb,
    write_book_as_of,
    collect_rows,
    fetch_sql_rows,
    write_book,
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def load_labelled_loans(data_dir: str) -> pd.DataFrame:
    query = """
        select l.*, credit_limit, interest_rate, epoch(paid_at - l.created_at) / 86400 as days
        from loans l join borrowers using (user_id)
    """
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.56), ("sf0.1", 0.63)])
def test_default_model_meets_minimum_auc_on_held_out_loans(
    spark, data_root, scale, least_area
):
    data_dir = str(data_root / scale)
    loans = load_labelled_loans(data_dir)
    scored = jobs.default_probability_model(spark, data_dir).toPandas()
    assert sorted(scored.loan_id) == sorted(
        loans[loans.created_at >= "2023-07-01"].loan_id
    )
    assert scored.default_probability.between(0, 1).all()
    matured = scored.merge(
        loans[loans.status.isin(["paid", "default"]) & (loans.due_at < AS_OF)]
    )
    defaulted = matured.status == "default"
    assert area_under_curve(defaulted, matured.default_probability) >= least_area
    assert abs(matured.default_probability.mean() - defaulted.mean()) <= 0.03


def test_default_model_fits_separate_effect_per_batch(spark, tmp_path):
    defaults_per_batch = {1: 2, 17: 10, 33: 18}
    clients = [
        {"user_id": 100 * batch + n, "batch": batch}
        for batch in defaults_per_batch
        for n in range(21)
    ]

    def make_loan(user_id, batch):
        created_at = at("2023-08-01" if user_id % 100 == 20 else "2022-01-01")
        status = "default" if user_id % 100 < defaults_per_batch[batch] else "paid"
        return {
            "loan_id": user_id,
            "user_id": user_id,
            "created_at": created_at,
            "status": status,
        }

    data_dir = write_book(
        tmp_path, borrowers=clients, loans=[make_loan(**client) for client in clients]
    )
    scored = sorted(collect_rows(jobs.default_probability_model(spark, data_dir)))
    assert [row[-1] for row in scored] == pytest.approx([0.1, 0.5, 0.9], abs=0.03)


def test_risk_features_are_not_clipped(spark):
    rows = [(1, 100, 300 * n, 500.0 * n, 30 * n, 9_000.0 * n * n, 0) for n in (1, 2, 3)]
    loans_df = spark.createDataFrame(
        rows, [*CLIENT_ATTRIBUTES, "loan_amount", *CREDIT_HISTORY_COLUMNS]
    )
    feature_names = ["interest_rate", "limit_use", "experience", "usual_days"]
    assert (
        np.diff(
            collect_rows(loans_df.withColumns(risk_features()), *feature_names), axis=0
        )
        > 0
    ).all()


def test_calibration_summarises_scored_loans(spark, sample_book):
    loans = load_labelled_loans(sample_book)
    matured = loans[loans.status.isin(["paid", "default"]) & (loans.due_at <= AS_OF)]
    scored = (
        jobs.default_probability_model(spark, sample_book).toPandas().merge(matured)
    )
    expected = []
    for band, group in scored.groupby(scored.default_probability * 100 // 5):
        default_count = int((group.status == "default").sum())
        predicted = group.default_probability
        rates = float(100 * predicted.mean()), 100 * default_count / len(group)
        expected.append((int(band) * 5, len(group), default_count, *rates))
    assert_same_rows(
        collect_rows(jobs.default_model_calibration(spark, sample_book)), expected
    )


def test_days_to_repay_model_outperforms_median_baseline(spark, sample_book):
    loans = load_labelled_loans(sample_book)
    repaid = loans[(loans.status == "paid") & (loans.days >= 0)]
    median_days = repaid[repaid.created_at < "2023-07-01"].days.median()
    predictions = jobs.days_to_repay_model(spark, sample_book).toPandas()
    held_out = predictions.merge(repaid[repaid.due_at < AS_OF])
    mae = (held_out.predicted_days - held_out.days).abs().mean()
    assert mae <= 0.85 * (median_days - held_out.days).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_client_segments_form_compact_clusters(spark, data_root, scale):
    data_dir = str(data_root / scale)
    result_df = jobs.client_segments(spark, data_dir)
    features_query = """
        select user_id, count(*), sum(loan_amount), avg(epoch(paid_at - l.created_at) / 86400)
        from loans l join borrowers b using (user_id)
        where b.status = 'approved' and l.status = 'paid'
            and loan_amount > 0 and paid_at >= l.created_at
        group by user_id
    """
    assert_same_rows(
        collect_rows(result_df.drop("segment")),
        fetch_sql_rows(data_dir, features_query),
    )
    clients = result_df.toPandas()
    features = np.log(clients[["loan_count", "total_loan_amount"]]).join(
        clients.avg_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clients.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) + 1 == clients.segment).mean() >= 0.95
    within_cluster_sq_distances = sq_distances[
        np.arange(len(features)), clients.segment - 1
    ]
    assert within_cluster_sq_distances.sum() <= 0.4 * (features.to_numpy() ** 2).sum()


def test_proposed_terms_reduce_risk_preserve_earnings_and_can_be_applied(
    spark, sample_book
):
    requests_df = jobs.credit_terms_recommendation(spark, sample_book)
    proposals = requests_df.toPandas()
    assert (
        len(proposals) > 500
        and proposals.user_id.is_unique
        and proposals.request_id.is_unique
    )
    assert (proposals.default_probability < proposals.current_default_probability).all()
    assert (proposals.expected_earning >= proposals.current_expected_earning).all()
    loans = load_labelled_loans(sample_book)
    assert not proposals.user_id.isin(loans[loans.status == "default"].user_id).any()

    borrowers_df = Book(spark, sample_book).borrowers
    term_columns = ["credit_limit", "interest_rate"]
    changed_df = apply_requests(
        borrowers_df, validate_requests(requests_df)
    ).clients.exceptAll(borrowers_df)
    assert set(collect_rows(changed_df, "user_id", *term_columns)) == set(
        collect_rows(requests_df, "user_id", *term_columns)
    )


def test_proposed_terms_pass_backtest_on_later_loans(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    cutoff = at("2023-05-01")
    snapshot_dir = write_book_as_of(data_dir, cutoff, tmp_path)
    proposals = jobs.credit_terms_recommendation(
        spark, snapshot_dir, as_of=cutoff
    ).toPandas()
    assert (
        (proposals.credit_limit / proposals.current_credit_limit)
        .between(0.8, 1.11)
        .all()
    )

    loans = load_labelled_loans(data_dir).drop(
        columns=["credit_limit", "interest_rate"]
    )
    is_matured = loans.status.isin(["paid", "default"]) & (loans.due_at < AS_OF)
    later_loans = loans[is_matured & (loans.created_at >= cutoff)].merge(
        proposals.drop(columns="status")
    )
    defaulted = later_loans.status == "default"
    assert area_under_curve(defaulted, later_loans.current_default_probability) > 0.55
    over_limit = later_loans.loan_amount > later_loans.credit_limit
    assert (
        over_limit.sum() > 100
        and defaulted[over_limit].mean() > defaulted[~over_limit].mean()
    )


def test_proposed_terms_match_brute_force(spark):
    def evaluate_offer(rate, usual_amount, limit_factor, rate_step):
        features = np.arcsinh(
            [(rate + rate_step) / 100, usual_amount * limit_factor / 1_000]
        )
        log_odds = -3 + features @ [1.5, 2] - 0.1 * np.log(1_000)
        risk = 1 / (1 + np.exp(-log_odds))
        due_factor = 1.04538 + (rate + rate_step) / 100 * 90 / 365
        earning = (
            usual_amount
            * limit_factor
            * ((1 - risk) * due_factor + risk * due_factor * 0.3 - 1.04538)
        )
        return risk, earning, 1_000 * limit_factor, rate + rate_step

    cases = list(product([5, 20, 50, 90], [100.0, 500.0, 950.0, None]))
    expected = []
    for rate, usual_amount in cases:
        adjustments = product(
            LIMIT_FACTORS, [step for step in RATE_STEPS if rate + step > 0]
        )
        offers = [
            evaluate_offer(rate, usual_amount or 500, *adjustment)
            for adjustment in adjustments
        ]
        current_risk, current_earning, *_ = evaluate_offer(
            rate, usual_amount or 500, 1, 0
        )
        eligible_offers = [
            offer
            for offer in offers
            if offer[0] <= current_risk and offer[1] >= current_earning
        ]
        max_earning_offer = max(eligible_offers, key=lambda offer: offer[1])
        expected.append(
            min(
                (offer for offer in eligible_offers if offer[1] >= 0),
                default=max_earning_offer,
            )[2:]
        )

    weights = {"interest_rate": 1.5, "limit_use": 2.0, "log_limit": -0.1}
    model = LinearModel(-3.0, weights, dict.fromkeys(weights, 0.0), training_rows=1)
    clients_df = spark.createDataFrame(
        [(user_id, 1, 1_000, *case, 0, 0.0, 0) for user_id, case in enumerate(cases)],
        ["user_id", *CLIENT_ATTRIBUTES, "usual_amount", *CREDIT_HISTORY_COLUMNS],
    )
    result_df = choose_terms(clients_df, model, recovery=0.3).orderBy("user_id")
    assert (
        collect_rows(result_df, "proposed.credit_limit", "proposed.interest_rate")
        == expected
    )


@pytest.mark.parametrize("name", SECTIONS["Models"])
def test_models_handle_empty_book(spark, empty_book, name):
    result_df = SECTIONS["Models"][name](spark, empty_book)
    assert result_df.count() == (4 if "term" in result_df.columns else 0)
