"""Tests comparing the vector index with brute-force nearest neighbour search."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from loanbook.llm import jobs, neighbours
from loanbook.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from loanbook.llm.neighbours import IndexSettings, VectorIndex
from tests.helpers import collect_rows

SCHEMA = "vec_id long, embedding array<double>, lists string, score string"


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "own", "own") for row in rows], SCHEMA
    ).coalesce(2)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    return centres[rng.integers(30, size=count)] + rng.normal(0, 0.3, (count, 16))


def recall(result, vectors, query_ids):
    """Validate ranks and scores, and return recall@5 against exact cosine similarity search."""
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    np.fill_diagonal(cosines, -np.inf)
    by_query = defaultdict(list)
    for query, rank, vec_id, score in sorted(
        collect_rows(result, "query_id", "rank", "vec_id", "score")
    ):
        assert score == pytest.approx(cosines[query, vec_id], abs=1e-13)
        by_query[query].append((-score, vec_id))
        assert rank == len(by_query[query])
    assert list(by_query) == list(query_ids)
    assert all(
        len(set(top_k)) == 5 and top_k == sorted(top_k) for top_k in by_query.values()
    )
    kth_scores = np.sort(cosines, axis=1)[:, -5]
    return np.mean(
        [
            -neg_score >= kth_scores[q] - 1e-13
            for q, top_k in by_query.items()
            for neg_score, _ in top_k
        ]
    )


def test_job_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(
        collect_rows(jobs.table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        recall(
            jobs.nearest_neighbours(spark, data_dir), vectors, range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_graph_finds_nearest_centroid_and_clusters_are_balanced():
    points = np.float32(normalize_vectors(make_clustered_vectors(8000)))
    graph = CentroidGraph(fit_balanced_centroids(points, 200, seed=0))
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.mean(graph.nearest(points)[0][:, 0] == nearest) > 0.98
    assert np.bincount(nearest).max() < 4 * 8000 / 200
    replica_counts = [
        len(list_ids) for list_ids in graph.assign(points, ratio=1.2, replicas=2)
    ]
    assert set(replica_counts) == {1, 2}


def test_pruning_skips_most_lists_and_results_are_independent_of_block_size(
    spark, monkeypatch
):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, IndexSettings(list_size=32))
    queries = vectors_df.filter("vec_id % 20 = 0")
    assert index.postings.count() == 3000
    probed_lists = index.graph.select(
        np.float32(normalize_vectors(vectors[::20])), index.ratio
    )
    assert np.mean(list(map(len, probed_lists))) < len(index.sizes) / 4
    result = index.search(queries)
    assert recall(result, vectors, range(0, 3000, 20)) >= 0.9
    baseline = sorted(collect_rows(result))
    assert [vec_id for query, _, vec_id, _ in baseline if query == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]

    monkeypatch.setattr(neighbours, "POSTINGS_PER_BLOCK", 200)
    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", 20)
    assert sorted(collect_rows(index.search(queries))) == baseline
    assert (
        recall(replace(index, ratio=1e9).search(queries), vectors, range(0, 3000, 20))
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [1.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            (1, [-1.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id not in (1, 2, 3)")
    )
    assert sorted(collect_rows(result)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_query_without_candidates_returns_no_rows(spark, rows):
    assert (
        VectorIndex.build(table(spark, rows))
        .search(table(spark, [(0, [1.0])]))
        .isEmpty()
    )
