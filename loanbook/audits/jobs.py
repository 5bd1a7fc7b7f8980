"""Audit jobs that run on the loan book in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.audits import integrity, lending, sampling
from loanbook.policy import LendingTerms
from loanbook.sources.book import Book
from loanbook.sources.schemas import STORED_TABLES


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column's nulls, distinct values and range; fail on a schema mismatch."""
    book = Book(spark, data_dir, strict=True)
    return integrity.profile_columns(
        {table.name: book.read(table) for table in STORED_TABLES}
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged rows with null keys, duplicate keys or strings that are too long."""
    book = Book(spark, data_dir)
    return integrity.find_constraint_violations(
        book.staged_loans, book.borrowers, book.loans, book.user_details
    )


def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged loans that reference a nonexistent client."""
    book = Book(spark, data_dir)
    return integrity.find_orphan_loans(book.loans, book.staged_loans, book.borrowers)


def record_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients and loans whose status is unknown or inconsistent with their dates."""
    book = Book(spark, data_dir)
    return integrity.audit_record_states(book.borrowers, book.loans)


def pricing_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    compound_interest: bool = False,
    days_in_year: int = 365,
    tolerance: float = lending.PRICE_TOLERANCE,
) -> DataFrame:
    """Reprice each loan from the lending terms and flag stored values that differ."""
    book = Book(spark, data_dir)
    terms = LendingTerms(compound_interest=compound_interest, days_in_year=days_in_year)
    return lending.pricing_audit(book.borrowers, book.loans, terms, tolerance)


def lending_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that should not have been issued and the lending rules they violate."""
    book = Book(spark, data_dir)
    return lending.lending_rule_audit(book.borrowers, book.loans)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loan book with the payment feed and return mismatched loans."""
    book = Book(spark, data_dir)
    return lending.reconcile_ledger(book.loans, book.loan_events)


def duplicate_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: float = lending.DUPLICATE_WINDOW_SECONDS,
) -> DataFrame:
    """Find transactions duplicated under different event ids and report the excess amounts."""
    return lending.duplicate_movements(
        Book(spark, data_dir).loan_events, within_seconds
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of loans by year and status for manual review."""
    return sampling.draw_stratified_sample(Book(spark, data_dir).loans, one_in, seed)
