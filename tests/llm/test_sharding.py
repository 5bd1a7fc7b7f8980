"""Tests that shards are balanced, uniformly shuffled, and contain each row exactly once."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from loanbook.llm import jobs, rows
from loanbook.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_documents,
)


def assert_balanced(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(assignments) and max(counts) - min(counts) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(0)
    cases = [[rng.randint(0, n) for n in range(size)] for size in [*range(40), 5000]]
    cases += [[0] * 300, list(range(300)), [0, *range(299)]]
    df = spark.createDataFrame(zip(cases), "draws array<int>")
    for draws, actual in collect_rows(df.select("draws", fisher_yates(df.draws))):
        expected = list(range(len(draws)))
        for i, j in reversed(list(enumerate(draws))):
            expected[i], expected[j] = expected[j], expected[i]
        assert actual == expected


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def collect_shuffled_rows(num_partitions, seed):
        df = spark.range(6001, numPartitions=num_partitions)
        return sorted(
            collect_rows(shuffle_into_shards(df, 7, seed, 3000), "shard", "slot", "id")
        )

    actual = collect_shuffled_rows(1, seed=0)
    assert_balanced([row[:2] for row in actual], 7)
    assert (
        actual == collect_shuffled_rows(5, seed=0) != collect_shuffled_rows(1, seed=1)
    )
    ids = [row[2] for row in actual]
    assert sorted(ids) == list(range(6001))
    for x, y in ((ids, range(6001)), (ids[1:], ids[:-1])):
        bin_counts = np.histogram2d(x, y, bins=10)[0]
        # Chi-squared test: with 81 degrees of freedom, a statistic of 130 has a p-value of about 0.0005.
        assert ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 130


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(rows, "REPEATS_PER_RUN", 100)
    docs_df = make_documents(spark, [(n * bool(n % 3), "text") for n in range(2400)])
    actual = collect_rows(shuffle_into_shards(docs_df, 8), "doc_id", "shard", "slot")
    assert_balanced([row[1:] for row in actual], 8)
    duplicates_per_shard = Counter(shard for doc_id, shard, _ in actual if doc_id == 0)
    assert (
        duplicates_per_shard.total() == 800 and max(duplicates_per_shard.values()) < 140
    )


def test_job_writes_shards_in_slot_order_and_returns_manifest(
    spark, sample_book, tmp_path
):
    texts = dict(collect_rows(jobs.table(spark, sample_book), "doc_id", "text"))
    manifest_df = jobs.shuffled_shards(spark, sample_book, str(tmp_path / "out"))
    assert_balanced(collect_rows(manifest_df, "shard", "slot"), 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_rows(manifest_df, "doc_id", "size", "text_crc32"), expected
    )
    for shard in range(8):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(texts) // 8))


def test_handles_edge_cases(odd_docs, no_docs, tmp_path):
    result_df = shuffle_into_shards(odd_docs, 16)
    assert_no_python_udfs(result_df)
    actual = collect_rows(
        result_df, "doc_id", "text", "lang", "source", "shard", "slot"
    )
    assert_same_rows([row[:4] for row in actual], EDGE_CASE_ROWS)
    assert_balanced([row[4:] for row in actual], 16)
    assert_extra_columns_preserved(result_df, "shard")
    assert write_shards(no_docs, str(tmp_path / "none"), 8).isEmpty()
