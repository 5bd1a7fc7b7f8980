"""Default rates and loan statuses by issue period, client batch and interest rate.

Only loans with a matching client are included. The default rate is defaulted loans divided by all
issued loans, so the denominator includes ongoing loans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import has_status
from loanbook.functions.money import (
    exact_sum,
    zero_if_null,
    percent,
    ratio,
    sum_where,
    round_two_places,
)
from loanbook.functions.times import issue_month, issue_year
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.policy import DEFAULT, ONGOING, PAID

PERIODS = {"years": issue_year, "months": issue_month}
STATUSES = (DEFAULT, PAID, ONGOING)
COUNT_COLUMNS = ["loan_issued", *[f"{status}_cnt" for status in STATUSES]]
AMOUNT_COLUMNS = ["issued_amount", *[f"{status}_amount" for status in STATUSES]]


def status_totals(
    borrowers: DataFrame, loans: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate loan count and principal by ``group_cols``, overall and for each status.

    ``group_cols`` may include the issue periods ``years`` and ``months``, or client columns such as
    ``batch``. Loans are pre-aggregated by client (and year, if requested) to avoid join skew. Few
    clients borrow twice in a month, so monthly totals skip that shuffle and salt the join instead.
    """
    periods = [PERIODS[name]() for name in group_cols if name in PERIODS]
    clients = borrowers.select(
        "user_id", *[name for name in group_cols if name not in PERIODS]
    )
    measures = [
        F.count("*").alias("loan_issued"),
        *[F.count_if(has_status(s)).alias(f"{s}_cnt") for s in STATUSES],
        exact_sum("loan_amount").alias("issued_amount"),
        *[
            sum_where(has_status(s), "loan_amount").alias(f"{s}_amount")
            for s in STATUSES
        ],
    ]
    if "months" in group_cols:
        matched_loans = lookup_join(
            loans.select("*", *periods), clients, "user_id", spread_by="loan_id"
        )
        return matched_loans.groupBy(*group_cols).agg(*measures)
    return roll_up(
        loans.groupBy("user_id", *periods).agg(*measures).join(clients, "user_id"),
        group_cols,
    )


def roll_up(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`status_totals` to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS + AMOUNT_COLUMNS]
    )


def default_rate() -> Column:
    """Return the ``default_rate`` column: ``default_cnt`` as a percentage of ``loan_issued``."""
    return percent("default_cnt", "loan_issued").alias("default_rate")


def default_rates(totals: DataFrame) -> DataFrame:
    """Compute the default rate for each group in :func:`status_totals`."""
    return totals.select(
        *_grouping_columns(totals), "loan_issued", "default_cnt", default_rate()
    )


def lowest_default_rate(totals: DataFrame) -> DataFrame:
    """Return the non-null groups with the lowest default rate, keeping ties on the exact fraction."""
    rates = default_rates(totals).dropna(subset=_grouping_columns(totals))
    min_rate = rates.agg(
        F.min(F.struct("default_rate", "default_cnt", "loan_issued"))
    ).scalar()
    default_count, loan_count = (
        F.col(name).cast("decimal(18,0)") for name in ("default_cnt", "loan_issued")
    )
    has_min_rate = default_count * F.col("lowest.loan_issued") == loan_count * F.col(
        "lowest.default_cnt"
    )
    return rates.withColumn("lowest", min_rate).filter(has_min_rate).drop("lowest")


def adherence(totals: DataFrame) -> DataFrame:
    """Compute the percentage of each group's principal and loan count in each status."""
    return totals.select(
        *_status_columns(totals),
        *[
            percent(f"{s}_amount", "issued_amount").alias(f"{s}_rate_amount")
            for s in STATUSES
        ],
        *[percent(f"{s}_cnt", "loan_issued").alias(f"{s}_rate") for s in STATUSES],
    )


def status_summary(totals: DataFrame) -> DataFrame:
    """Compute each group's percentage of loans per status, rounded for the operations summary."""
    status_rates = [
        round_two_places(percent(f"{s}_cnt", "loan_issued")).alias(f"{s}_rate")
        for s in STATUSES
    ]
    return totals.select(*_status_columns(totals), *status_rates)


def default_rate_cube(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute default rates and exact client counts for all grouping sets of year, batch and rate.

    Each client has one batch and one rate, so client counts are additive across those dimensions.
    They are not additive across years, so all-year subtotals count each client in their first year
    only. This avoids a distinct count and lets the cube expand a few pre-aggregated rows instead of
    every loan.
    """
    dimensions = ["years", "batch", "interest_rate"]
    additive_cols = [
        "loan_issued",
        "issued_amount",
        "default_cnt",
        "clients",
        "new_clients",
    ]
    sum_exprs = [F.sum(name).alias(name) for name in additive_cols]
    is_first_year = (
        F.row_number().over(Window.partitionBy("user_id").orderBy("years")) == 1
    )
    base_totals = (
        loans.groupBy("user_id", issue_year())
        .agg(
            F.count("*").alias("loan_issued"),
            exact_sum("loan_amount").alias("issued_amount"),
            F.count_if(has_status(DEFAULT)).alias("default_cnt"),
        )
        .withColumns({"clients": F.lit(1), "new_clients": is_first_year.cast("int")})
        .join(borrowers.select("user_id", "batch", "interest_rate"), "user_id")
        .groupBy(*dimensions)
        .agg(*sum_exprs)
    )
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    cube = base_totals.cube(*dimensions).agg(grouping_set.alias("subset"), *sum_exprs)
    is_grouped_by_year = F.col("subset").startswith("years")
    return cube.select(
        F.when(F.col("subset") == "", "all")
        .otherwise(F.col("subset"))
        .alias("grouped_by"),
        *dimensions,
        "loan_issued",
        F.when(is_grouped_by_year, F.col("clients"))
        .otherwise(F.col("new_clients"))
        .alias("client_count"),
        zero_if_null("issued_amount").cast("double").alias("issued_amount"),
        "default_cnt",
        default_rate(),
    )


def default_rate_significance(totals: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of independence between default and each grouping column.

    With millions of loans nearly any difference is significant, so Cramer's V is included as the
    effect size.
    """
    return union_all(
        _chi_square_test(totals, factor) for factor in _grouping_columns(totals)
    )


def _chi_square_test(totals: DataFrame, factor: str) -> DataFrame:
    non_null_totals = totals.filter(F.col(factor).isNotNull())
    pooled_rate = non_null_totals.agg(
        ratio(F.sum("default_cnt"), F.sum("loan_issued"))
    ).scalar()
    levels = roll_up(non_null_totals, [factor]).withColumn("share", pooled_rate)
    expected = F.col("loan_issued") * F.col("share")
    # A level's defaulted and non-defaulted cells have the same squared residual, so one term covers both.
    contribution = ratio(
        (F.col("default_cnt") - expected) ** 2, expected * (1 - F.col("share"))
    )
    chi_square = F.when(F.count("*") > 1, F.sum(contribution))
    return levels.agg(
        F.lit(factor).alias("factor"),
        zero_if_null(F.sum("loan_issued")).alias("loan_count"),
        F.count("*").alias("level_count"),
        chi_square.alias("chi_square"),
        F.sqrt(ratio(chi_square, F.sum("loan_issued"))).alias("cramers_v"),
    )


def _grouping_columns(totals: DataFrame) -> list[str]:
    return [
        name for name in totals.columns if name not in COUNT_COLUMNS + AMOUNT_COLUMNS
    ]


def _status_columns(totals: DataFrame) -> list[Column | str]:
    return [
        *_grouping_columns(totals),
        *COUNT_COLUMNS,
        *[F.col(name).cast("double") for name in AMOUNT_COLUMNS],
    ]
