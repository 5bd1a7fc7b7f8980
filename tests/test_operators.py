"""Tests that skew-aware operators match reference implementations and spread hot keys across partitions."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanbook.operators import scans
from loanbook.operators.components import connected_components
from loanbook.operators.joins import JOIN_TYPES, lookup_join
from loanbook.operators.keyed import latest_per_key, upsert
from loanbook.operators.skew import find_skewed_groups
from loanbook.operators.spans import Period
from tests.helpers import (
    NO_BROADCASTS,
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
)

ROWS = 6_000
FIXED_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
} | NO_BROADCASTS


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of keys are 0 and 20% are null, with many tied and null times."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "id",
        "case when id % 2 = 0 then 0 when id % 10 > 3 then id % 700 end as key",
        "nullif(pmod(hash(id), 3), 0) as time",
        "nullif(pmod(hash(id, 1), 1000), 7) as value",
    )


@pytest.fixture
def names(spark):
    return spark.range(500).selectExpr("id as key", "concat('n', id) as name")


def largest_partition_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_sizes) / ROWS


def test_skew_detection_flags_only_oversized_groups(skewed):
    assert len(find_skewed_groups(skewed, ["key"])) == 2
    assert find_skewed_groups(skewed, ["id"]) == {}
    assert find_skewed_groups(skewed.limit(0), ["key"]) == {}


@pytest.mark.parametrize("estimate", [1, 10**15])
def test_skew_detection_tolerates_inaccurate_size_estimates(
    skewed, monkeypatch, estimate
):
    monkeypatch.setattr("loanbook.operators.skew.estimated_bytes", lambda df: estimate)
    assert len(find_skewed_groups(skewed, ["key"])) == 2


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_matches_unsalted_join(no_broadcasts, skewed, names, how):
    salted_df = lookup_join(skewed, names, "key", how, spread_by="id")
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(names, "key", how))
    )


def test_lookup_join_reduces_partition_skew(spark, skewed, names):
    with settings(spark, FIXED_PARTITIONS):
        assert largest_partition_share(skewed.join(names, "key", "left")) > 0.5
        assert (
            largest_partition_share(
                lookup_join(skewed, names, "key", "left", spread_by="id")
            )
            < 0.3
        )


def test_lookup_join_broadcasts_small_table_without_salting(skewed, names):
    plan = physical_plan(lookup_join(skewed, names, "key", spread_by="id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed, names):
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(skewed, names, "key", "full", spread_by="id")


@pytest.mark.parametrize("by", [["key"], []], ids=["per key", "whole table"])
def test_scan_matches_native_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.min("value").over(preceding_window),
        F.max("value").over(preceding_window),
        F.lag(F.struct("value")).over(window),
        F.lead(F.struct("value")).over(window),
    )
    scanned_df = scans.scan(
        skewed,
        by,
        ["time", "id"],
        place=scans.count_before(),
        total=scans.sum_before("value"),
        low=scans.min_before("value"),
        high=scans.max_before("value"),
        previous=scans.previous_row("value"),
        next=scans.next_row("value"),
    )
    assert_same_rows(collect_rows(scanned_df), collect_rows(expected_df))


@pytest.mark.parametrize("by", [["key"], []], ids=["per key", "whole table"])
def test_scan_splits_skewed_groups_across_partitions(spark, skewed, by):
    with settings(spark, FIXED_PARTITIONS):
        scanned_df = scans.scan(skewed, by, ["time", "id"], place=scans.count_before())
        assert largest_partition_share(scanned_df.filter("place >= 0")) < 0.3


def test_second_scan_carries_values_across_empty_buckets(skewed):
    window = scans.SkewAwareWindow(skewed, ["key"], ["id"])
    sparse_df = window.scan(skewed, place=scans.count_before()).filter(
        "place in (5, 1500, 2999)"
    )
    rescanned_df = window.scan(sparse_df, previous=scans.previous_row("place")).filter(
        "key = 0"
    )
    assert sorted(collect_rows(rescanned_df, "place", "previous.place")) == [
        (5, None),
        (1500, 5),
        (2999, 1500),
    ]


def test_upsert_replaces_entire_row_with_latest_version(spark):
    schema = "key int, version int, value string"
    target_df = spark.createDataFrame([(1, 0, "old"), (2, 0, "kept")], schema)
    updates_df = spark.createDataFrame(
        [(1, 2, None), (1, 1, "passed over"), (3, 1, "new")], schema
    )
    merged_df = upsert(target_df, latest_per_key(updates_df, "key", ["version"]), "key")
    assert sorted(collect_rows(merged_df)) == [
        (1, 2, None),
        (2, 0, "kept"),
        (3, 1, "new"),
    ]


def test_daily_totals_match_brute_force_counts(spark):
    rng = random.Random(0)
    base_date = date(2023, 1, 1)

    def random_date():
        return rng.choice(
            [None, *[base_date + timedelta(days=n) for n in range(-5, 30)]]
        )

    spans = [(rng.randrange(12), random_date(), random_date()) for _ in range(80)]
    period = Period(base_date, base_date + timedelta(days=19))
    spans_df = spark.createDataFrame(spans, "key int, start date, end date")
    totals_df = period.daily_totals(spans_df, spans=F.count("*")).join(
        period.daily_totals(period.without_overlap(spans_df, "key"), keys=F.count("*")),
        "day",
    )
    expected = []
    for day in (base_date + timedelta(days=n) for n in range(20)):
        active_keys = [
            key
            for key, start, end in spans
            if start and start <= day < (end or date.max)
        ]
        expected.append((day, len(active_keys), len(set(active_keys))))
    assert sorted(collect_rows(totals_df)) == expected


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(component) for component in components.values()}


@pytest.mark.parametrize(
    "layout", [{}, FIXED_PARTITIONS], ids=["one task", "many tasks"]
)
def test_connected_components_match_reference_implementation(
    spark, layout, monkeypatch
):
    monkeypatch.setattr("loanbook.operators.components.EDGES_PER_TASK", 20)
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(2**40, 2**40 + leaf) for leaf in range(400)]
    random_edges = [
        (-rng.randrange(1, 500), -rng.randrange(1, 500)) for _ in range(250)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:10]
    with settings(spark, layout):
        labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
        components = collect_rows(
            labels_df.groupBy("component").agg(F.collect_list("node"))
        )
    assert {
        frozenset(nodes) for _, nodes in components
    } == reference_connected_components(edges)
    assert all(
        label in nodes and len(set(nodes)) == len(nodes) for label, nodes in components
    )
