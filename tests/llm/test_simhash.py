"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loanbook.llm import bktree, jobs, simhash
from tests.helpers import physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints():
    """Generate random fingerprints, a dense near-duplicate cluster, and a chain spaced 3 bits apart."""
    rng = random.Random(0)
    random_values = [rng.getrandbits(64) for _ in range(200)]
    cluster = [
        random_values[0] ^ sum(1 << b for b in rng.sample(range(24), 4))
        for _ in range(400)
    ]
    chain = [random_values[1] ^ (2 ** (3 * length) - 1) for length in range(21)]
    return sorted({value - 2**63 for value in random_values + cluster + chain})


@pytest.mark.parametrize("radius", [0, 3, 10])
def test_bktree_radius_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bktree, "VISITS_PER_STEP", 500)
    fingerprints = make_clustered_fingerprints()
    forest = bktree.Forest.build(0, np.array(fingerprints))
    matches = forest.search(np.array(fingerprints), radius)
    actual = [
        (fingerprints[query_idx], forest.nodes[node_idx])
        for batch in matches
        for query_idx, node_idx in zip(*batch)
    ]
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11])
def test_any_three_bits_are_excluded_by_at_least_one_block_mask(count):
    masks = simhash.block_masks(3, count)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1000


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_splitting_shards_preserves_connected_components(spark, broadcast_bytes):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.find_fingerprint_edges(fingerprints_df, 3, 20, broadcast_bytes)
    assert ("Broadcast" in physical_plan(edges_df)) == bool(broadcast_bytes)
    pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if hamming_distance(a, b) <= 3
    ]
    assert components(fingerprints, collect_rows(edges_df)) == components(
        fingerprints, pairs
    )


def test_job_matches_brute_force(spark, sample_book, tmp_path):
    texts = collect_rows(jobs.table(spark, sample_book), "doc_id", "text")
    texts += [(-1 - doc_id, f"{text} and so on") for doc_id, text in texts[:200]]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(fingerprints, pairs).items()
    ]
    assert sorted(collect_rows(jobs.near_duplicates(spark, str(tmp_path)))) == sorted(
        expected
    )


def test_fingerprints_match_reference_for_edge_cases(spark):
    texts = [
        "One",
        "a\x0bB",
        "É x\x1cy z",
        "a b c d",
        "a a a a b",
        *(r[1] for r in EDGE_CASE_ROWS),
    ]
    result_df = make_documents(spark, enumerate(texts)).select(
        simhash.simhash_fingerprint()
    )
    assert [value % 2**64 for (value,) in collect_rows(result_df)] == list(
        map(plain_fingerprint, texts)
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    expected = [EDGE_CASE_ROWS[n][:2] for n in (0, 2, 3, 6, 7, 8, 9)]
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_skewed_duplicate_group(spark):
    rows = [(n, generate_text(12, n * bool(n % 3))) for n in range(600)]
    groups_df = simhash.find_near_duplicate_groups(
        make_documents(spark, [(None, rows[0][1]), *rows])
    )
    expected = {None: 0} | {n: n * bool(n % 3) for n in range(600)}
    assert dict(collect_rows(groups_df, "doc_id", "component_id")) == expected


def test_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
