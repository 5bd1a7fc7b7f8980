"""Tests for report results, checked against hand-calculated values, and their physical plans."""

from datetime import timedelta

import pytest

from loanbook.catalog import JOBS
from loanbook.reports import jobs, vintages
from tests.helpers import at, make_dataframe, physical_plan, collect_rows, write_book

# user_id, status, batch, credit_limit, interest_rate
CLIENTS = [
    (1, "approved", 1, 5000, 20),
    (2, "approved", 1, 5000, 30),
    (3, "denied", 2, 1000, 70),
    (4, "approved", 2, 5000, 70),
    (5, "approved", 3, 5000, 90),
    (6, "approved", 2, 5000, 20),
]
# loan_id, user_id, created_at, paid_at, status, principal, due_amount, amount_paid
LOANS = [
    (101, 1, "2022-12-01", "2022-12-02 20:00", "paid", 1000, 1094.70, 1094.70),
    (102, 1, "2023-01-10", "2023-01-12 20:00", "paid", 2000, 2189.39, 2189.39),
    (103, 2, "2023-01-15", "2023-03-16", "paid", 1000, 1119.35, 1119.35),
    (104, 3, "2023-01-05", None, "default", 2000, 2435.97, 500),
    (105, 4, "2023-11-16", "2023-12-16", "paid", 1000, 1217.98, 1217.98),
    (106, 2, "2023-11-03", None, "ongoing", 1000, 1119.35, 100),
    (107, 4, "2024-01-20 12:00", None, "ongoing", 3000, 3653.95, 0),
    (108, 6, "2023-10-27", None, "ongoing", 1000, 1094.70, 0),
    (109, 1, "2024-01-18", None, "ongoing", 1000, 1094.70, 0),
]


def make_loan(
    loan_id, user_id, created_at, paid_at, status, principal, due_amount, amount_paid
):
    return {
        "loan_id": loan_id,
        "user_id": user_id,
        "created_at": at(created_at),
        "due_at": at(created_at) + timedelta(days=90),
        "paid_at": paid_at and at(paid_at),
        "status": status,
        "loan_amount": principal,
        "tax": round(principal * 0.04538, 2),
        "due_amount": due_amount,
        "amount_paid": amount_paid,
    }


@pytest.fixture(scope="module")
def small_book(tmp_path_factory):
    columns = ["user_id", "status", "batch", "credit_limit", "interest_rate"]
    return write_book(
        tmp_path_factory.mktemp("small"),
        borrowers=[dict(zip(columns, client, strict=True)) for client in CLIENTS],
        loans=[make_loan(*values) for values in LOANS],
        user_details=[{"user_id": user_id} for user_id in (2, 4, 6)],
    )


def test_growth_skips_months_without_loans(spark, small_book):
    assert collect_rows(jobs.monthly_profitability(spark, small_book)) == [
        (2022, 12, 1, 1000, 0, 1094.70, 49.32, 4.93, None),
        (2023, 1, 3, 5000, 2435.97, 3808.74, -1418.16, -28.36, 400),
        (2023, 10, 1, 1000, 0, 0, -1045.38, -104.54, -80),
        (2023, 11, 2, 2000, 0, 1317.98, -772.78, -38.64, 100),
        (2024, 1, 2, 4000, 0, 0, -4181.52, -104.54, 100),
    ]


def test_issuance_series_are_sorted_chronologically(spark, small_book):
    assert collect_rows(
        jobs.issuance_series(spark, small_book, unit=1), "month_label", "cnt"
    ) == [
        ("12-2022", 1),
        ("01-2023", 3),
        ("10-2023", 1),
        ("11-2023", 2),
        ("01-2024", 2),
    ]
    yearly_rows = collect_rows(jobs.yearly_issuance(spark, small_book))
    assert yearly_rows == [(2022, 0.01), (2023, 0.08), (2024, 0.04)]


def test_matured_months_include_december_of_prior_years(spark, small_book):
    matured_rows = collect_rows(
        jobs.matured_profitability(spark, small_book), "month_label", "is_profitable"
    )
    assert dict(matured_rows) == {"12-2022": True, "01-2023": False, "10-2023": False}


def test_as_of_date_determines_reporting_cutoff(spark, small_book):
    assert collect_rows(jobs.yearly_growth(spark, small_book)) == [
        (2022, 0),
        (2023, 700),
    ]
    growth_df = jobs.yearly_growth(spark, small_book, as_of=at("2025-01-01"))
    assert collect_rows(growth_df)[-1] == (2024, -50)


def test_clients_are_ranked(spark, small_book):
    assert collect_rows(jobs.client_scores(spark, small_book)) == [
        (1, 3284.09, 0.82, 1, 1.0),
        (4, 1217.98, 0.30, 30, 0.18),
        (2, 1119.35, 0.56, 60, 0.10),
    ]
    assert collect_rows(jobs.best_clients(spark, small_book, top=2), "user_id") == [
        (1,),
        (4,),
    ]
    assert collect_rows(jobs.worst_clients(spark, small_book)) == [(3, 1935.97)]
    assert collect_rows(jobs.best_batch(spark, small_book)) == [(1, 5, 0, 0)]


def test_best_clients_uses_custom_score_weights(spark, small_book):
    speed_only_weights = {"amount": 0, "speed": 1, "ratio": 0}
    best_clients_df = jobs.best_clients(
        spark, small_book, top=3, weights=speed_only_weights
    )
    assert collect_rows(best_clients_df, "user_id", "score") == [
        (1, 1),
        (4, 0.51),
        (2, 0),
    ]


def test_recent_activity_lower_bound_is_exclusive(spark, small_book):
    assert collect_rows(jobs.recent_activity(spark, small_book)) == [
        (2, 4000, 1, 1217.98)
    ]
    assert collect_rows(jobs.recent_activity(spark, small_book, lookback_days=7)) == [
        (1, 3000, 0, None)
    ]


def test_audits_flag_only_loan_exceeding_credit_limit(spark, small_book):
    flag_columns = ["due_at_wrong", "tax_wrong", "due_amount_wrong"]
    assert set(
        collect_rows(JOBS["pricing_audit"](spark, small_book), *flag_columns)
    ) == {(False,) * 3}
    compound_audit_df = JOBS["pricing_audit"](spark, small_book, compound_interest=True)
    assert set(collect_rows(compound_audit_df, *flag_columns)) == {(False, False, True)}
    assert collect_rows(JOBS["lending_rule_audit"](spark, small_book)) == [
        (104, 3, "over_limit")
    ]


@pytest.mark.parametrize(
    ("received", "factor"), [(110, 1.21), (50, 0.25), (0, None), (1e4, None)]
)
def test_annual_return_of_a_half_year_loan(spark, received, factor):
    loan = {
        **make_loan(1, 1, "2021-01-01", "2021-07-02 12:00", "paid", 100, 0, received),
        "tax": 0,
    }
    result = vintages.annual_return(
        make_dataframe(spark, "loans", [loan]), at("2023-01-01")
    ).first()
    assert result.annual_factor == (factor and pytest.approx(factor, rel=1e-12))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_book):
    plan = physical_plan(JOBS["payments_due"](spark, sample_book))
    assert (
        "EqualTo(status,ongoing)" in plan
        and "GreaterThan(due_at,2024-01-25T00:00)" in plan
    )
    plan = physical_plan(jobs.default_rate_by_batch(spark, sample_book))
    assert "ReadSchema: struct<user_id:bigint,status:string>" in plan
    plan = physical_plan(jobs.yearly_issuance(spark, sample_book))
    assert "ReadSchema: struct<created_at:timestamp_ntz,loan_amount:double>" in plan


def test_best_clients_avoids_global_sort_and_window(spark, sample_book):
    plan = physical_plan(jobs.best_clients(spark, sample_book))
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
