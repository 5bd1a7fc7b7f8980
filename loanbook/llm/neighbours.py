"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Follows Chen et al. (2021). Centroids are fitted on a bounded sample and indexed in an in-memory
graph. Each vector is assigned to its nearest posting list, and boundary vectors are replicated to
a few more. A query probes the lists whose centroids are within a ratio of its nearest one. This
pruning ratio is tuned by measuring recall against brute-force search, so it adapts to how
clustered the vectors are.

Input rows have ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null, or if its
vector is null, zero, or has a null or non-finite component. Shorter vectors are zero-padded.
Duplicate rows count once, and an id with several vectors is scored by its best match.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.batches import positions_in_runs, find_run_starts
from loanbook.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from loanbook.llm.expressions import array_literal
from loanbook.llm.rows import bounded_sample
from loanbook.workspace import materialize_as_parquet

SAMPLES_PER_LIST = 8
VECTORS_PER_STEP = 256
POSTINGS_PER_BLOCK = 8_192
QUERIES_PER_GROUP = 2_048
MATCHES_SCHEMA = "query_id long, vec_id long, score double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building a vector index.

    ``list_size`` is the target number of vectors per posting list before replication. Centroids
    are fitted on at most ``sample_size`` vectors, with at least ``SAMPLES_PER_LIST`` each, so very
    large tables get longer lists rather than more of them. A vector is assigned to at most
    ``replicas`` lists, those within ``boundary_ratio`` of its nearest. Pruning is relaxed until
    ``trial_queries`` sampled vectors reach ``target_recall`` on their ``k`` nearest neighbours.
    """

    k: int = 5
    list_size: int = 128
    sample_size: int = 100_000
    replicas: int = 4
    boundary_ratio: float = 1.05
    trial_queries: int = 256
    target_recall: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index of valid vectors, with its list sizes, pruning ratio and measured recall."""

    settings: IndexSettings
    postings: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    ratio: float = 1.0
    recall: float = 1.0

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Fit the centroids, assign vectors to posting lists, and tune the pruning ratio."""
        valid_df = _filter_valid_vectors(vectors)
        count, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample = bounded_sample(
            valid_df, settings.sample_size, settings.seed, count
        ).toArrow()
        if not len(sample):
            sample = pa.table({"embedding": [[1.0]]})
        points = _normalise_vectors(sample["embedding"], dim or 1, np.float32)
        num_lists = max(
            1, min(count // settings.list_size, len(points) // SAMPLES_PER_LIST)
        )
        graph = CentroidGraph(fit_balanced_centroids(points, num_lists, settings.seed))

        list_ids = _assign_lists(
            graph, lambda v: graph.assign(v, settings.boundary_ratio, settings.replicas)
        )
        postings = materialize_as_parquet(valid_df.withColumn("lists", list_ids))
        index = cls(
            settings, postings, graph, _count_rows_per_list(postings, graph)
        )._tuned(count)
        log.info(
            "%d lists, ratio %.3f, recall %.3f",
            len(index.sizes),
            index.ratio,
            index.recall,
        )
        return index

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``.

        If fewer than ``k`` neighbours exist, all are returned. The score is the cosine similarity
        of the original vectors in double precision. Ranks start at 1, and ties go to the smaller
        ``vec_id``. A query never matches its own id.

        To handle skew, the concatenated posting lists are split into equal blocks, and the queries
        of a hot list are salted into groups. Each task compares one group with one block, which
        bounds its input on both sides.
        """
        k = self.settings.k
        dim = self.graph.centroids.shape[1]
        probes = _filter_valid_vectors(queries).withColumn(
            "lists", _assign_lists(self.graph, self._selector())
        )
        probes = materialize_as_parquet(probes)
        groups_per_list = -(
            -_count_rows_per_list(probes, self.graph) // QUERIES_PER_GROUP
        )
        list_starts, list_sizes, group_counts = (
            array_literal(values.tolist(), "array<long>")
            for values in (
                np.cumsum(self.sizes) - self.sizes,
                self.sizes,
                groups_per_list,
            )
        )

        def get_block_id(list_id: Column, offset: Column | int) -> Column:
            return F.floor((list_starts[list_id] + offset) / POSTINGS_PER_BLOCK)

        def get_cells(list_id: Column) -> Column:
            group = F.pmod(F.xxhash64("vec_id"), group_counts[list_id]).alias("group")
            blocks = F.sequence(
                get_block_id(list_id, 0), get_block_id(list_id, list_sizes[list_id] - 1)
            )
            return F.transform(
                blocks, lambda block: F.struct(block.alias("block"), group)
            )

        probed_cells = F.array_distinct(F.flatten(F.transform("lists", get_cells)))
        queries_df = probes.select("*", F.inline(probed_cells))
        list_id = F.col("list")
        postings_df = (
            self.postings.select(
                "vec_id", "embedding", F.explode("lists").alias("list")
            )
            .filter(group_counts[list_id] > 0)
            .withColumn(
                "block",
                get_block_id(
                    list_id, F.pmod(F.xxhash64("vec_id"), list_sizes[list_id])
                ),
            )
            .withColumn(
                "group", F.explode(F.sequence(F.lit(0), group_counts[list_id] - 1))
            )
        )
        cell_keys = "block", "group"
        cogrouped = queries_df.groupBy(*cell_keys).cogroup(
            postings_df.groupBy(*cell_keys)
        )
        return _rank_top_k(
            cogrouped.applyInArrow(
                lambda a, b: _search_cell(a, b, k, dim), MATCHES_SCHEMA
            ),
            k,
        )

    def _selector(self) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Return a function that maps query vectors to the posting lists to probe.

        It selects the lists within the pruning ratio, adding more if needed to get ``k`` results.
        """
        graph = self.graph
        sizes = self.sizes
        ratio = self.ratio
        min_postings = (self.settings.k + 1) * self.settings.replicas

        def expand_probes(vector: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
            if sizes[list_ids].sum() < min_postings:
                order = np.argsort(-graph.centroids @ vector, kind="stable")
                list_ids = np.union1d(
                    list_ids,
                    order[: np.cumsum(sizes[order]).searchsorted(min_postings) + 1],
                )
            return list_ids[sizes[list_ids] > 0]

        return lambda vectors: list(
            map(expand_probes, vectors, graph.select(vectors, ratio))
        )

    def _tuned(self, count: int) -> "VectorIndex":
        """Return the index with the smallest ratio that meets the target recall on sampled queries."""
        settings = self.settings
        vectors = self.postings.drop("lists")
        queries = bounded_sample(
            vectors, settings.trial_queries, settings.seed + 1, count
        ).toArrow()
        if not len(queries):
            return self
        # Safe to broadcast: at most k rows per sampled query.
        ground_truth = F.broadcast(find_exact_neighbours(vectors, queries, settings.k))
        neighbours = self.postings.join(ground_truth, "vec_id").groupBy(
            "query_id", "vec_id"
        )
        neighbours = neighbours.agg(F.min("lists").alias("lists")).collect()
        points = _normalise_vectors(
            queries["embedding"], self.graph.centroids.shape[1], np.float32
        )

        def evaluate(slack: float) -> "VectorIndex":
            index = replace(self, ratio=1 + slack)
            probed_lists = dict(
                zip(queries["vec_id"].to_pylist(), map(set, index._selector()(points)))
            )
            hits = [
                not probed_lists[row.query_id].isdisjoint(row.lists)
                for row in neighbours
            ]
            return replace(index, recall=float(np.mean(hits)) if hits else 1.0)

        low, high = 0.0, 0.125
        while (best := evaluate(high)).recall < min(settings.target_recall, 1):
            low, high = high, 2 * high
        for _ in range(4):
            middle = (low + high) / 2
            if (index := evaluate(middle)).recall >= settings.target_recall:
                best, high = index, middle
            else:
                low = middle
        return best


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by brute force, for a small set of valid queries.

    This is the ground truth that :meth:`VectorIndex.search` approximates.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dim = max(_embedding_dim(queries), _embedding_dim(batch))
            query_vectors, batch_vectors = (
                _normalise_vectors(t["embedding"], dim) for t in (queries, batch)
            )
            ids = queries["vec_id"].to_numpy(), batch["vec_id"].to_numpy()
            yield from _merge_top_k(
                _iter_candidates(ids[0], query_vectors, ids[1], batch_vectors, k), k
            ).to_batches()

    return _rank_top_k(
        _filter_valid_vectors(vectors).mapInArrow(search_batches, MATCHES_SCHEMA), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _assign_lists(
    graph: CentroidGraph, selector: Callable[[np.ndarray], list[np.ndarray]]
) -> Column:
    """Return a column of the posting list ids that ``selector`` picks for each ``embedding``."""

    @F.arrow_udf("array<int>")
    def select_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_STEP):
                chunk = batch[start : start + VECTORS_PER_STEP]
                assignments = selector(
                    _normalise_vectors(chunk, graph.centroids.shape[1], np.float32)
                )
                yield pa.array(
                    [list_ids.tolist() for list_ids in assignments],
                    pa.list_(pa.int32()),
                )

    return select_lists("embedding")


def _count_rows_per_list(df: DataFrame, graph: CentroidGraph) -> np.ndarray:
    """Count the rows of ``df`` that reference each posting list."""
    counts = np.zeros(len(graph.centroids), np.int64)
    exploded_df = df.select(F.explode("lists").alias("list"))
    for list_id, count in exploded_df.groupBy("list").count().collect():
        counts[list_id] = count
    return counts


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated_df = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = deduplicated_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_cell(queries: pa.Table, postings: pa.Table, k: int, dim: int) -> pa.Table:
    """Return each query's top ``k`` matches from its probed lists in one (block, group) cell."""
    postings = postings.sort_by("list")
    dim = max(dim, _embedding_dim(queries))
    query_vectors, vectors = (
        _normalise_vectors(t["embedding"], dim) for t in (queries, postings)
    )
    query_ids = queries["vec_id"].to_numpy()
    ids = postings["vec_id"].to_numpy()
    probes = queries["lists"].combine_chunks()
    list_ids = postings["list"].to_numpy()
    query_rows = pc.list_parent_indices(probes).to_numpy()
    probed_lists = probes.flatten().to_numpy()

    def iter_list_candidates() -> Iterator[tuple[np.ndarray, ...]]:
        for start, stop in pairwise([*find_run_starts(list_ids), len(list_ids)]):
            rows = query_rows[probed_lists == list_ids[start]]
            span = slice(start, stop)
            yield from _iter_candidates(
                query_ids[rows], query_vectors[rows], ids[span], vectors[span], k
            )

    return _merge_top_k(iter_list_candidates(), k)


def _iter_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(query_ids, ids, scores)`` arrays that include each query's top ``k`` ids."""
    # Identical vectors tie, so keep only their k + 1 smallest ids; one may be the query's own.
    _, labels = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    pairs, rows = np.unique(np.stack([labels, ids], axis=1), axis=0, return_index=True)
    rows = rows[positions_in_runs(pairs[:, 0]) <= k]
    ids, vectors = ids[rows], vectors[rows]
    num_candidates = min(len(ids), k + len(ids) - len(np.unique(ids)))
    for start in range(0, len(queries), VECTORS_PER_STEP):
        chunk = slice(start, start + VECTORS_PER_STEP)
        approx_scores = np.where(
            query_ids[chunk, None] == ids, -np.inf, queries[chunk] @ vectors.T
        )
        threshold = np.maximum(
            np.partition(approx_scores, -num_candidates, axis=1)[:, [-num_candidates]],
            -2,
        )
        query_rows, vector_rows = np.nonzero(approx_scores >= threshold - 1e-12)
        # Matmul rounding depends on position, so rescore each pair to make identical vectors tie.
        scores = (queries[chunk][query_rows] * vectors[vector_rows]).sum(axis=1)
        yield query_ids[chunk][query_rows], ids[vector_rows], scores.clip(-1, 1)


def _merge_top_k(candidates: Iterator[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    empty_arrays = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query_ids, ids, scores = map(np.concatenate, zip(empty_arrays, *candidates))
    order = np.lexsort((ids, -scores, query_ids))
    _, first_indices = np.unique(
        np.stack([query_ids, ids], axis=1)[order], axis=0, return_index=True
    )
    order = order[np.sort(first_indices)]
    order = order[positions_in_runs(query_ids[order]) < k]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )


def _embedding_dim(table: pa.Table | pa.RecordBatch) -> int:
    return pc.max(pc.list_value_length(table["embedding"])).as_py() or 1


def _normalise_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dim: int, dtype: type = float
) -> np.ndarray:
    """Return a matrix of L2-normalised vectors, truncated or zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(embeddings), dim), dtype)
    for start in range(0, len(embeddings), POSTINGS_PER_BLOCK):
        chunk = embeddings[start : start + POSTINGS_PER_BLOCK]
        lengths = pc.list_value_length(chunk).to_numpy()
        rows = np.zeros((len(chunk), max(dim, lengths.max())))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = pc.list_flatten(
            chunk
        ).to_numpy()
        # Dividing by the largest component first keeps the squares from overflowing.
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        matrix[start : start + len(chunk)] = rows[:, :dim]
    return matrix
