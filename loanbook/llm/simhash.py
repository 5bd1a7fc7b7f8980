"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Only distinct fingerprints are searched, so any number of exact duplicates costs a single row.
When split into ``radius + n`` blocks, two fingerprints within the Hamming radius match on at least
``n`` blocks (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore sharded once per
combination of ``n`` blocks, and each probes only the trees of its own shards. Tasks build the
trees and emit a spanning forest of the matches instead of every matching pair.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.batches import map_texts
from loanbook.llm.bktree import Forest
from loanbook.llm.rows import pack_distinct_rows, row_digest
from loanbook.operators.components import connected_components
from loanbook.operators.joins import lookup_join
from loanbook.workspace import materialize_as_parquet

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15
NODE_BYTES = 16
# A search visits a large fraction of its tree, so add blocks until trees shrink to about this size.
TYPICAL_TREE_NODES = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    shard_size: int = 32_768,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``digest`` and ``keep`` per input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest ``doc_id`` in the connected component. ``keep`` flags that document, with ties on
    id broken by the full-row ``digest``. Null ids sort last. Null and blank texts have fingerprint
    zero and are matched like any other. Duplicate rows all get the same result.

    ``shard_size`` and ``broadcast_bytes`` only tune execution and never affect the result; see
    :func:`find_fingerprint_edges`.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", row_digest(docs).alias("digest")
    )
    fingerprints = materialize_as_parquet(
        docs.select(
            sort_key.alias("place"),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("place").alias("first"))
    )
    edges = find_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), radius, shard_size, broadcast_bytes
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    by_component = components.join(distinct_fingerprints, "fingerprint").groupBy(
        "component"
    )
    canonical_docs = materialize_as_parquet(
        by_component.agg(F.min("first").alias("leader"))
    )
    matched = lookup_join(
        components, canonical_docs, "component", spread_by="fingerprint"
    )
    canonical_lookup = distinct_fingerprints.join(matched, "fingerprint", "left")
    canonical_lookup = materialize_as_parquet(
        canonical_lookup.select(
            "fingerprint", F.coalesce("leader", "first").alias("leader")
        )
    )
    return lookup_join(
        fingerprints, canonical_lookup, "fingerprint", spread_by="place"
    ).select(
        "place.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "place.digest",
        (F.col("place") == F.col("leader")).alias("keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`find_near_duplicate_groups` group."""
    canonical_digests = (
        find_near_duplicate_groups(docs, shingle_words, radius)
        .filter("keep")
        .select("digest")
    )
    return (
        pack_distinct_rows(docs)
        .join(canonical_digests.distinct(), "digest", "left_semi")
        .select("row.*")
    )


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words hashes to zero.
    """
    return map_texts(
        lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``radius``.

    Each shard holds about ``shard_size`` fingerprints. A shard skewed by many near-duplicates is
    split into pieces, each with its own trees, which are searched by separate tasks. The trees are
    broadcast if their total size is at most ``broadcast_bytes``. Otherwise each is shuffled to the
    tasks that probe it, so no single process holds them all.
    """
    count = distinct_fingerprints.count()
    masks = block_masks(radius, count)
    forests = _build_forests(
        distinct_fingerprints,
        masks,
        max(1, math.ceil(count / shard_size)),
        2 * shard_size,
    )
    target_pieces = F.sequence("piece", F.col("pieces") - 1)
    probes = forests.select(
        "mask",
        "shard",
        F.col("piece").alias("probe_piece"),
        F.col("nodes").alias("probes"),
        F.explode(target_pieces).alias("piece"),
    )
    join_keys = ["mask", "shard", "piece"]
    if count * len(masks) * NODE_BYTES <= broadcast_bytes:
        search_pairs = probes.join(F.broadcast(forests), join_keys)
    else:
        replicated = forests.withColumn(
            "probe_piece", F.explode(F.sequence(F.lit(0), "piece"))
        )
        search_pairs = probes.join(
            replicated.hint("merge"), [*join_keys, "probe_piece"]
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, *arrays in zip(*batch.columns):
                nodes, edges, queries = (array.values.to_numpy() for array in arrays)
                yield _find_spanning_edges(
                    Forest(mask.as_py(), nodes, edges), queries, radius
                )

    return search_pairs.select("mask", "nodes", "edges", "probes").mapInArrow(
        search_partition, "a long, b long"
    )


def block_masks(radius: int, count: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``radius`` match under one.

    The number of masks grows with the fingerprint ``count`` to keep the trees small.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}, not {radius}"
        )
    num_matching = 1
    while count > TYPICAL_TREE_NODES * 2 ** (
        FINGERPRINT_BITS * num_matching / (radius + num_matching)
    ):
        num_matching += 1
    num_blocks = radius + num_matching
    return [
        _bits_to_int64(np.isin(np.arange(FINGERPRINT_BITS) % num_blocks, block_ids))
        for block_ids in combinations(range(num_blocks), num_matching)
    ]


def _build_forests(
    distinct_fingerprints: DataFrame, masks: list[int], num_shards: int, piece_size: int
) -> DataFrame:
    """Build a BK-tree forest for each piece of each shard, returning one row per forest."""
    shard_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    sharded = distinct_fingerprints.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    )
    sharded = sharded.withColumn(
        "shard", F.xxhash64("mask", F.pmod(F.xxhash64(shard_key), F.lit(num_shards)))
    )
    piece_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / piece_size).alias("pieces")
    )
    with_piece_counts = lookup_join(
        sharded, materialize_as_parquet(piece_counts), "shard", spread_by="fingerprint"
    )
    salted = with_piece_counts.withColumn(
        "piece", F.pmod(F.xxhash64("fingerprint"), "pieces")
    )
    group_keys = ["mask", "shard", "piece", "pieces"]

    def build_forest(piece: pa.Table) -> pa.Table:
        forest = Forest.build(piece["mask"][0].as_py(), piece["fingerprint"].to_numpy())
        key_columns = {name: piece[name][:1] for name in group_keys}
        return pa.table(
            {**key_columns, "nodes": [forest.nodes], "edges": [forest.edges]}
        )

    schema = "mask long, shard long, piece long, pieces long, nodes array<long>, edges array<long>"
    return materialize_as_parquet(
        salted.groupBy(*group_keys).applyInArrow(build_forest, schema)
    )


def _find_spanning_edges(
    forest: Forest, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Group matches with union-find and return at most one edge per fingerprint, to its root."""
    fingerprints = np.append(probes, forest.nodes)
    root = np.arange(len(fingerprints))
    for left, node in forest.search(probes, radius):
        right = len(probes) + node
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
    has_edge = fingerprints != fingerprints[root]
    return pa.record_batch(
        [fingerprints[has_edge], fingerprints[root[has_edge]]], names=["a", "b"]
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return _bits_to_int64(bit_votes > 0)


def _bits_to_int64(bits: np.ndarray) -> int:
    """Pack bits, least significant first, into a signed 64-bit integer."""
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])
