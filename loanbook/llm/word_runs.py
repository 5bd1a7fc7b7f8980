"""Detection of repeated word sequences, regardless of sentence boundaries.

A window is a fixed number of consecutive words. Its anchor is its n-gram with the minimum hash
(winnowing: Schleimer, Wilkerson and Aiken, 2003), so equal windows have equal anchors, and a span
of adjacent windows shares one. Windows are compared individually only where an anchor repeats.
"""

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.batches import expand_ranges, find_run_starts, iter_text_slices
from loanbook.operators.scans import min_before, scan
from loanbook.workspace import materialize_as_parquet

ANCHOR_WORDS = 7


def find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc, start, end)`` ranges of ``width``-word windows that duplicate an earlier one.

    ``texts`` needs a ``doc`` column, which defines the order, and a non-null ``text``. Windows are
    indexed by their first word, from 0, and each row covers the windows in ``[start, end)``.
    ``width`` must be at least ``ANCHOR_WORDS``.
    """
    span = F.struct("doc", "start", "end", "digest")
    spans = materialize_as_parquet(_hash_anchor_spans(texts, width))
    scanned_spans = scan(spans, ["anchor"], ["doc", "start"], earliest=min_before(span))
    candidates = materialize_as_parquet(scanned_spans.filter(F.col("earliest") < span))

    # A span identical to the earliest one with the same anchor needs no per-window comparison.
    is_duplicate = F.col("digest") == F.col("earliest.digest")
    unresolved_spans = materialize_as_parquet(
        candidates.filter(~is_duplicate)
        .select(F.inline(F.array(span, "earliest")))
        .groupBy("doc")
        .agg(merge_ranges().alias("stretches"))
    )
    position = F.struct("doc", "start")
    windows = materialize_as_parquet(
        _hash_windows(texts.join(unresolved_spans, "doc"), width)
    )
    scanned_windows = scan(
        windows, ["digest"], ["doc", "start"], earliest=min_before(position)
    )
    duplicate_windows = scanned_windows.filter(F.col("earliest") < position).withColumn(
        "end", F.col("start") + 1
    )
    columns = ["doc", "start", "end"]
    return (
        candidates.filter(is_duplicate)
        .select(columns)
        .union(duplicate_windows.select(columns))
    )


def merge_ranges() -> Column:
    """Aggregate a group's ``(start, end)`` ranges into a sorted array, merging adjacent ranges.

    Duplicates are allowed, but ranges must be non-empty and must not otherwise overlap.
    """
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    return F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)).alias("start"),
        F.sort_array(F.array_except(ends, starts)).alias("end"),
    )


def _hash_anchor_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc, anchor, digest, start, end)`` for each span of windows sharing an anchor."""

    def hash_text(text: str) -> tuple[np.ndarray, ...]:
        word_hashes = _word_hashes(text)
        if len(word_hashes) < width:
            return (np.empty(0, np.int64),) * 4
        ngram_hashes = _window_digests(word_hashes, ANCHOR_WORDS)
        anchor_indices = sliding_window_view(
            ngram_hashes, width - ANCHOR_WORDS + 1
        ).argmin(axis=1)
        anchor_indices += np.arange(len(anchor_indices))
        starts = find_run_starts(anchor_indices)
        digests = np.add.reduceat(_window_digests(word_hashes, width), starts)
        return (
            ngram_hashes[anchor_indices[starts]],
            digests,
            starts,
            np.append(starts[1:], len(anchor_indices)),
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, text_slice in iter_text_slices(batch["text"]):
                *keys, start, end = _concat_doc_arrays(
                    batch["doc"][offset:], list(map(hash_text, text_slice))
                )
                columns = [*keys, np.int32(start), np.int32(end)]
                yield pa.record_batch(
                    columns, names=["doc", "anchor", "digest", "start", "end"]
                )

    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        hash_partition, f"doc {doc_type}, anchor long, digest long, start int, end int"
    )


def _hash_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc, digest, start)`` for each window in the spans listed in ``stretches``."""

    def hash_text(text: str, spans: pa.ListScalar) -> tuple[np.ndarray, ...]:
        _, starts = expand_ranges(
            *(bounds.to_numpy() for bounds in spans.values.flatten())
        )
        return _window_digests(_word_hashes(text), width)[starts], np.int32(starts)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, text_slice in iter_text_slices(batch["text"]):
                doc_arrays = list(
                    map(hash_text, text_slice, batch["stretches"][offset:])
                )
                columns = _concat_doc_arrays(batch["doc"][offset:], doc_arrays)
                yield pa.record_batch(columns, names=["doc", "digest", "start"])

    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(hash_partition, f"doc {doc_type}, digest long, start int")


def _concat_doc_arrays(
    docs: pa.Array, doc_arrays: list[tuple[np.ndarray, ...]]
) -> list:
    """Concatenate the arrays of the leading ``docs`` into columns, prepending a document column."""
    doc_indices = np.repeat(
        np.arange(len(doc_arrays)), [len(columns[0]) for columns in doc_arrays]
    )
    return [docs.take(doc_indices), *map(np.concatenate, zip(*doc_arrays))]


def _word_hashes(text: str) -> np.ndarray:
    # Delimit with newlines: normalisation can insert a space into a word, but never a line break.
    lines = unicodedata.normalize("NFKC", "\n".join(text.split())).casefold().encode()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines.splitlines()), np.uint64)


def _window_digests(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-word window to 64 bits, mixed so that sums are also valid digests."""
    weights = _weights(width)
    sums = np.correlate(word_hashes, weights)
    return ((sums ^ (sums >> 32)) * weights[0]).view(np.int64)


@cache
def _weights(width: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(width)], np.uint64
    )
