"""Incrementally maintain monthly loan totals without re-aggregating the full loan table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.changes.loans import get_pending_loans
from loanbook.functions.columns import has_status
from loanbook.functions.money import sum_or_zero
from loanbook.functions.times import (
    first_of_month,
    in_any_range,
    issue_month,
    issue_year,
    month_start,
)
from loanbook.operators.keyed import union_all, upsert
from loanbook.policy import DEFAULT
from loanbook.sources.schemas import LOANS
from loanbook.sources.store import Store

REPORT = "monthly_report"
REPORTED_FILES = "monthly_report_files"


def build_monthly_report(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, default count, principal and payments by issue month.

    A row without a ``loan_id`` is a placeholder that only ensures its month is in the output.
    """
    return (
        loans.filter(F.col("created_at").isNotNull())
        .groupBy(issue_year(), issue_month())
        .agg(
            F.count("loan_id").alias("loan_issued"),
            F.count_if(has_status(DEFAULT)).alias("default_cnt"),
            sum_or_zero("loan_amount").cast("double").alias("total_loan_amount"),
            sum_or_zero("amount_paid").cast("double").alias("total_amount_paid"),
        )
    )


def refresh_report(store: Store, loans: DataFrame, versions: DataFrame) -> DataFrame:
    """Incrementally refresh the stored monthly report from ``loans`` and their latest ``versions``.

    Months that a version moves a loan into or out of are recomputed and flagged ``restated``. The
    report is stored with a manifest of its source files, so months with loans added or changed
    since the last run are also recomputed. If a source file was removed, all months are rebuilt.
    """
    history = _read_all_row_versions(loans)
    current_files = history.select("file").distinct()
    previous, _ = store.parts(REPORT)
    reported_files = (
        previous.read(REPORTED_FILES)
        if previous and REPORTED_FILES in previous.contents
        else None
    )
    if reported_files is None or not reported_files.subtract(current_files).isEmpty():
        store.publish("monthly-totals", {REPORT: build_monthly_report(loans)})
        stale_months = set()
    else:
        changed_ids = history.join(reported_files, "file", "left_anti").select(
            "loan_id"
        )
        # Months restated in the previous run may include versions that have since been withdrawn.
        stale_months = _collect_issue_months(
            history.join(changed_ids, "loan_id", "left_semi")
        ) | {
            date(row.years, row.months, 1)
            for row in previous.read(REPORT).filter("restated").collect()
        }

    replaced_loans = loans.join(versions.select("loan_id"), "loan_id", "left_semi")
    restated_months = _collect_issue_months(union_all([versions, replaced_loans]))
    month_starts = F.explode(
        F.lit(sorted(restated_months)).cast("array<timestamp_ntz>")
    ).alias("created_at")
    placeholders = loans.sparkSession.range(1, numPartitions=1).select(month_starts)
    updated_loans = upsert(
        _filter_by_issue_months(loans, restated_months | stale_months),
        get_pending_loans(versions),
        "loan_id",
    )
    month = F.make_date("years", "months", F.lit(1))
    unchanged_totals = store.read(REPORT).filter(
        ~month.isin(restated_months | stale_months)
    )
    report = union_all(
        [
            unchanged_totals,
            build_monthly_report(union_all([updated_loans, placeholders])),
        ]
    )
    report = report.withColumn("restated", month.isin(restated_months))
    store.publish("restated-months", {REPORT: report, REPORTED_FILES: current_files})
    return store.read(REPORT)


def _read_all_row_versions(loans: DataFrame) -> DataFrame:
    """Read all source rows of ``loans``, including superseded ones, with a ``file`` hash."""
    reader = loans.sparkSession.read.schema(LOANS.schema)
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    raw_loans = reader.parquet(*loans.inputFiles())
    return raw_loans.select(
        "loan_id", "created_at", F.xxhash64(*metadata_cols).alias("file")
    )


def _collect_issue_months(loans: DataFrame) -> set[date]:
    months = loans.select(month_start("created_at").alias("month")).dropna().distinct()
    return {row.month for row in months.collect()}


def _filter_by_issue_months(loans: DataFrame, months: Iterable[date]) -> DataFrame:
    return loans.filter(
        in_any_range("created_at", [(m, first_of_month(m, 1)) for m in months])
    )
