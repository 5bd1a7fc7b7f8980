"""Monthly and yearly loan issuance and profitability reports.

All reports derive from :func:`monthly_totals`, so they need only one pass over the loans.
Unpartitioned windows are safe here because the totals have only twelve rows per year.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import all_matching_labels, has_status
from loanbook.functions.money import (
    exact_sum,
    percent,
    ratio,
    sum_where,
    round_two_places,
)
from loanbook.functions.times import issue_month, issue_year, month_label
from loanbook.policy import DEFAULT

CHART_UNIT = 100_000


def monthly_totals(loans: DataFrame) -> DataFrame:
    """Compute exact, additive totals per issue month; undated loans form one row with null keys."""
    outlay = F.col("loan_amount") + F.col("tax")
    is_defaulted = has_status(DEFAULT)
    return loans.groupBy(issue_year(), issue_month()).agg(
        F.count("*").alias("loan_issued"),
        F.count_if(is_defaulted).alias("default_cnt"),
        exact_sum("loan_amount").alias("total_loan_amount"),
        exact_sum("amount_paid").alias("total_amount_paid"),
        exact_sum(F.col("due_amount") - outlay).alias("expected_earning"),
        exact_sum(F.col("amount_paid") - outlay).alias("total_earning"),
        sum_where(is_defaulted, "due_amount").alias("default_amount"),
    )


def monthly_issuance(totals: DataFrame, unit: int = 1) -> DataFrame:
    """Return monthly loan count, principal and expected earnings assuming full repayment.

    Amounts are expressed in multiples of ``unit``.
    """
    return totals.select(
        "years",
        "months",
        F.col("loan_issued").alias("cnt"),
        ratio("total_loan_amount", F.lit(unit)).alias("total_loan_amount"),
        ratio("expected_earning", F.lit(unit)).alias("expected_earning"),
        percent("expected_earning", "total_loan_amount").alias("per"),
    )


def best_issuance_month(totals: DataFrame) -> DataFrame:
    """Return the months with the highest principal and the highest loan count, including ties."""
    global_window = Window.partitionBy()
    criteria = {"amount": "total_loan_amount", "count": "loan_issued"}
    max_conditions = {
        name: F.col(metric) == F.max(metric).over(global_window)
        for name, metric in criteria.items()
    }
    return (
        totals.filter(F.col("years").isNotNull())
        .withColumn("wins", all_matching_labels(max_conditions))
        .select(
            F.explode("wins").alias("criterion"),
            "years",
            "months",
            F.col("loan_issued").alias("cnt"),
            F.col("total_loan_amount").cast("double"),
        )
    )


def issuance_series(totals: DataFrame, unit: int = CHART_UNIT) -> DataFrame:
    """Return :func:`monthly_issuance` as a labelled time series for charts, excluding undated loans."""
    dated_issuance = monthly_issuance(totals.filter(F.col("years").isNotNull()), unit)
    return dated_issuance.select("*", month_label()).orderBy("years", "months")


def monthly_profitability(totals: DataFrame) -> DataFrame:
    """Compute monthly realised earnings and principal growth over the previous month with loans.

    Unpaid amounts are treated as losses, which understates earnings for recent months;
    :func:`matured_profitability` excludes those months. ``default_amount`` is the amount due on
    defaulted loans, not their principal.
    """
    order_cols = [F.asc_nulls_last("years"), "months"]
    previous_principal = F.lag("total_loan_amount").over(Window.orderBy(*order_cols))
    growth = _growth(F.col("total_loan_amount"), previous_principal).alias(
        "growth_percentage"
    )
    return totals.select(*_profitability_columns(), growth).orderBy(*order_cols)


def matured_profitability(totals: DataFrame, cutoff_date: date) -> DataFrame:
    """Return realised earnings and a profitability flag for months starting before ``cutoff_date``."""
    matured = totals.filter(F.make_date("years", "months", F.lit(1)) < cutoff_date)
    is_profitable = F.coalesce(F.col("earning_rate") > 0, F.lit(False))
    return matured.select(*_profitability_columns()).select(
        "*", month_label(), is_profitable.alias("is_profitable")
    )


def yearly_growth(totals: DataFrame, cutoff_year: int) -> DataFrame:
    """Compute principal growth for each year before ``cutoff_year``.

    Growth is relative to the previous year with loans, and is 0 for the first year.
    """
    year_window = Window.orderBy("years")
    growth = _growth(F.col("lent"), F.lag("lent").over(year_window))
    is_first_year = F.row_number().over(year_window) == 1
    return _yearly_principal(totals.filter(F.col("years") < cutoff_year)).select(
        "years", F.when(is_first_year, 0.0).otherwise(growth).alias("growth_percentage")
    )


def yearly_issuance(totals: DataFrame, unit: int = CHART_UNIT) -> DataFrame:
    """Return yearly principal in multiples of ``unit``, sorted by year with nulls last."""
    issued_amount = ratio("lent", F.lit(unit)).alias("loan_amount_issued")
    return (
        _yearly_principal(totals)
        .select("years", issued_amount)
        .orderBy(F.asc_nulls_last("years"))
    )


def _yearly_principal(totals: DataFrame) -> DataFrame:
    return totals.groupBy("years").agg(F.sum("total_loan_amount").alias("lent"))


def _growth(current: Column, previous: Column) -> Column:
    return round_two_places(percent(current - previous, previous))


def _profitability_columns() -> list[Column | str]:
    amount_cols = [
        "total_loan_amount",
        "default_amount",
        "total_amount_paid",
        "total_earning",
    ]
    return [
        "years",
        "months",
        "loan_issued",
        *[round_two_places(name).alias(name) for name in amount_cols],
        round_two_places(percent("total_earning", "total_loan_amount")).alias(
            "earning_rate"
        ),
    ]
