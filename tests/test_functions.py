"""Tests for column expressions: money, dates and times, search, CSV fields and templates."""

import bisect
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.functions import money, times
from loanbook.functions.columns import (
    all_matching_labels,
    count_at_most,
    first_matching_label,
)
from loanbook.functions.templates import TemplateError, render
from loanbook.policy import LendingTerms
from tests.helpers import DST_TIME_ZONE, at, collect_rows, settings


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(
        spark.range(1, numPartitions=1).select(*columns).first()
    )


def test_exact_sum_does_not_depend_on_partitioning(spark):
    cents = random.Random(0).choices(range(-(10**10), 10**11), k=5_000)
    amounts_df = spark.createDataFrame(
        [(value / 100,) for value in cents] + [(None,)], "amount double"
    )
    for num_partitions in (1, 7):
        (total,) = (
            amounts_df.repartition(num_partitions)
            .agg(money.exact_sum("amount"))
            .first()
        )
        assert total == Decimal(sum(cents)) / 100


def test_exact_sum_preserves_cents_beyond_double_precision(spark):
    amounts_df = spark.createDataFrame([(1e17,), (0.01,), (1e17,)], "amount double")
    assert amounts_df.agg(money.exact_sum("amount")).first()[0] == Decimal(
        "200000000000000000.01"
    )


def test_money_functions_handle_large_amounts_overflow_and_nan(spark):
    rows = [(0, 1e19), (0, 1e19), (0, 0.01), (1, 1e300), (2, float("nan")), (2, 1.0)]
    amounts_df = spark.createDataFrame(rows, "kind int, amount double")
    totals = dict(amounts_df.groupBy("kind").agg(money.exact_sum("amount")).collect())
    assert totals == {0: Decimal("20000000000000000000.01"), 1: None, 2: None}
    rounded = (
        amounts_df.filter("kind < 2").select(money.round_two_places("amount")).collect()
    )
    assert [value for (value,) in rounded] == [1e19, 1e19, 0.01, 1e300]


def test_rounds_half_away_from_zero(evaluate):
    values = [1.005, -1.005, 0.4449, 0.5 + 0.3 * 0.25, 2.675]
    rounded = evaluate(*[money.round_two_places(F.lit(value)) for value in values])
    assert rounded == [1.01, -1.01, 0.44, 0.58, 2.68]


def test_percent_is_null_for_zero_or_null_divisor(evaluate):
    divisors = [F.lit(8), F.lit(0), F.lit(None)]
    assert evaluate(*[money.percent(F.lit(1), divisor) for divisor in divisors]) == [
        12.5,
        None,
        None,
    ]


def test_format_money_uses_fixed_point_notation(evaluate):
    formatted = evaluate(
        *[money.format_money(F.lit(v)) for v in (123456789.5, 1e-7, -0.001, 0.125)]
    )
    assert formatted == ["123456789.50", "0.00", "0.00", "0.13"]


def test_interest_conventions(evaluate):
    conventions = [
        LendingTerms(),
        LendingTerms(compound_interest=True, days_in_year=360),
    ]
    fractions = evaluate(
        *[money.term_interest_fraction(F.lit(73), terms) for terms in conventions]
    )
    assert fractions == pytest.approx([0.18, 1.73**0.25 - 1])


@pytest.mark.parametrize(
    ("start", "end", "whole"),
    [
        ("2023-01-01 23:00", "2023-01-02 01:00", 0),
        ("2023-01-01 00:00", "2023-01-02 20:00", 1),
        ("2023-01-02 20:00", "2023-01-01 00:00", -1),
        ("2023-03-10 02:45", "2023-03-12 02:30", 1),
    ],
)
def test_whole_days_ignores_date_boundaries_and_dst(spark, evaluate, start, end, whole):
    with settings(spark, DST_TIME_ZONE):
        elapsed = times.whole_days(
            times.timestamp_literal(at(start)), times.timestamp_literal(at(end))
        )
        assert evaluate(elapsed) == [whole]


def test_closing_day_rounds_up_except_at_midnight(evaluate):
    timestamps = [at("2023-05-01"), at("2023-05-01 00:00:00.000001")]
    closing_days = evaluate(
        *[times.closing_day(times.timestamp_literal(ts)) for ts in timestamps]
    )
    assert closing_days == [date(2023, 5, 1), date(2023, 5, 2)]


def test_month_arithmetic_crosses_years(evaluate):
    assert times.first_of_month(at("2024-01-25"), -2) == date(2023, 11, 1)
    next_month = times.month_number(F.lit(date(2023, 12, 31))) + 1
    assert evaluate(times.month_from_number(next_month)) == [date(2024, 1, 1)]


def test_ranges_are_half_open_and_may_overlap(spark):
    noon = times.timestamp_literal(at("2022-12-31 12:00")) + times.days(
        F.col("id").cast("int")
    )
    ranges = [
        (date(2023, 1, start), date(2023, 1, end))
        for start, end in [(8, 9), (2, 6), (3, 4)]
    ]
    filtered_df = (
        spark.range(12).withColumn("ts", noon).filter(times.in_any_range("ts", ranges))
    )
    assert collect_rows(filtered_df, "id") == [(2,), (3,), (4,), (5,), (8,)]


def test_labels_treat_null_as_false(evaluate):
    rules = {"a": F.lit(None).cast("boolean"), "b": F.lit(True), "c": F.lit(True)}
    assert evaluate(first_matching_label(rules), all_matching_labels(rules)) == [
        "b",
        ["b", "c"],
    ]


@pytest.mark.parametrize("length", [1, 2, 7, 8, 33])
def test_binary_search(spark, length):
    sorted_values = sorted(random.Random(length).choices(range(1, 19), k=length))
    result_df = spark.range(20).select(
        count_at_most(F.lit(sorted_values), length, F.col("id"))
    )
    assert collect_rows(result_df) == [
        (bisect.bisect_right(sorted_values, value),) for value in range(20)
    ]


def test_render_substitutes_values_literally_in_single_pass(evaluate):
    fields = {"name": F.lit("${sum} %s \\1"), "sum": F.lit(5), "gap": F.lit(None)}
    rendered = render("100% of $$$sum, ${name}, $gap, ${sum}", fields, "n/a")
    assert evaluate(rendered) == ["100% of $5, ${sum} %s \\1, n/a, 5"]


@pytest.mark.parametrize("template", ["${other}", "costs 5$", "${name"])
def test_render_rejects_invalid_templates(spark, template):
    with pytest.raises(TemplateError):
        render(template, {"name": F.lit("x")}, "n/a")
