"""Tests that mix targets match iterative redistribution and sampled sizes approximate them."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.mixing import apply_mix, plan_mix
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_documents,
)

COLUMNS = ["source", "size", "source_size", "target", "taken"]


def compute_expected_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining * weight / (sum(uncapped.values()) or 1)
            for s, weight in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan, weights=None):
    by_source = defaultdict(list)
    for source, *metrics in plan:
        by_source[source].append(metrics)
    sizes = {source: sum(row[0] for row in rows) for source, rows in by_source.items()}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, weights or dict(zip(sorted_sources, cycle((5, 2, 1))))
    )
    for source, rows in by_source.items():
        for size, source_size, target, sampled_size in rows:
            assert (source_size, target) == (
                sizes[source],
                pytest.approx(targets.get(source, 0)),
            )
            full_epochs = int(target // source_size) if size else 0
            assert (
                sampled_size in (full_epochs * size, (full_epochs + 1) * size)
                and sampled_size <= 3 * size
            )
        abs_error = abs(sum(row[3] for row in rows) - targets.get(source, 0))
        assert abs_error <= max(row[0] for row in rows) / 2 + 1e-6


def test_job_meets_all_source_targets(spark, sample_book):
    actual = collect_rows(jobs.source_mix(spark, sample_book), "doc_id", *COLUMNS)
    assert_meets_targets([row[1:] for row in actual])
    texts = collect_rows(jobs.table(spark, sample_book), "doc_id", "text")
    assert {row[0]: row[2] for row in actual} == {
        n: len(text.encode().split()) for n, text in texts
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_plan_caps_small_sources_successively_and_is_deterministic(spark):
    rng = random.Random(0)
    counts = {"B": 2, "a": 60, "b": 900, "￮": 130, "🙂": 40, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(0, 40), None, source) for n, source in enumerate(sources)
    ]
    docs = make_documents(spark, rows + [(0, "one row repeated", None, "b")] * 500)
    actual = collect_rows(plan_mix(docs, (5, 2, 1)), "doc_id", *COLUMNS)
    assert_meets_targets([row[1:] for row in actual])
    repartitioned = collect_rows(
        plan_mix(docs.repartition(3), (5, 2, 1)), "doc_id", *COLUMNS
    )
    assert len(actual) == len(rows) + 500 and Counter(actual) == Counter(repartitioned)


def test_inclusion_probability_is_proportional_to_priority(spark):
    docs = make_documents(spark, [(n, "word") for n in range(10_000)])
    plan = plan_mix(docs, [1], budget=1.4, priority=F.col("doc_id") % 5)
    copies = sorted(collect_rows(plan.groupBy(F.col("doc_id") % 5).avg("copies")))
    assert [mean for _, mean in copies] == pytest.approx(
        [1, 1.2, 1.4, 1.6, 1.8], abs=0.03
    )
    assert sum(mean for _, mean in copies) == pytest.approx(5 * 1.4)


def test_handles_edge_case_rows_with_weights_by_source_name(odd_docs):
    weights = {"web": 1, None: 2}
    plan = plan_mix(odd_docs, weights)
    assert_no_python_udfs(plan)
    assert_meets_targets(collect_rows(plan, *COLUMNS), weights)
    mixed_docs = apply_mix(odd_docs, plan)
    eligible_rows = [
        row for row in EDGE_CASE_ROWS if row[3] != "books" and (row[1] or "").split()
    ]
    assert Counter(
        collect_rows(mixed_docs, "doc_id", "text", "lang", "source")
    ) == Counter(3 * eligible_rows)
    assert_extra_columns_preserved(mixed_docs)


def test_handles_empty_input(no_docs):
    assert apply_mix(no_docs, plan_mix(no_docs, [1])).isEmpty()
