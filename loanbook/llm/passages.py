"""Passage-level deduplication by hashing paragraphs, lines or sentences.

Each text is split into units, and only their digests and offsets are shuffled. The first
occurrence of each digest is kept. Where a passage starts or ends mid-sentence, sliding word windows
find its exact boundaries. The duplicate spans are then joined back to their documents and removed.
"""

import re
import unicodedata
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.batches import iter_text_slices
from loanbook.llm.expressions import sanitise_text
from loanbook.llm.word_runs import merge_ranges, find_repeated_windows
from loanbook.operators.scans import min_before, scan
from loanbook.workspace import checkpoint, materialize_as_parquet

# The delimiter pattern for each unit type. Trailing whitespace is part of the unit.
UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    "sentence": r"[.!?\n。！？](?:(?<![.!?])|\s)\s*",
}
# Shorter fragments are so common that any sequence of them would look like a copied passage.
MIN_SENTENCE_WORDS = 3
# Shorter word n-grams within sentences recur by chance.
MIN_RUN_WORDS = 13
WORD_PATTERN = re.compile(r"\S+")
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
CLEANED_TEXT_TYPE = pa.struct([("text", pa.string()), ("removed", pa.list_(SPAN_TYPE))])


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = 30,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and record their spans in ``removed``.

    ``unit`` is ``"paragraph"``, ``"line"``, or ``"sentence"``, which also splits lines at sentence
    boundaries and so detects passages pasted mid-line. Consecutive fragments such as "No! Stop!"
    form one unit. Units are compared by a 64-bit digest, ignoring case, spacing and Unicode
    normalisation form. A unit is a duplicate if an equal one precedes it when ordered by ``rank``
    and ``doc_id`` (nulls last), then by text hash and offset.

    With ``"sentence"``, any sequence of ``min_words`` words (at least ``MIN_RUN_WORDS``) that occurs
    earlier is also a duplicate, from its first word to its last, even without a whole sentence.

    Consecutive duplicates form a passage, which is removed if it has at least ``min_words`` words
    or is the whole text. This preserves headings and stock phrases, which recur without being
    copied; ``min_words=1`` removes every duplicate. A span's ``start`` (inclusive) and ``end``
    (exclusive) are zero-based code point offsets into the original text.

    Every row is returned, with null and empty texts unchanged. Rows with the same id and text are
    treated as one document, so they get the same result and are not duplicates of each other.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {tuple(UNIT_DELIMITERS)}, not {unit!r}")
    ids_are_unique = _has_unique_ids(docs)
    doc_key = _document_key(ids_are_unique, rank)

    texts_df = docs.select(doc_key.alias("doc"), sanitise_text().alias("text"))
    keyed_df = docs.select(doc_key.alias("doc"), F.struct("*").alias("row"))
    with _shuffle_cleanup_enabled(docs.sparkSession):
        duplicate_units_df = _find_duplicate_units(
            materialize_as_parquet(_hash_units(texts_df, unit))
        )
        matches_df = materialize_as_parquet(
            duplicate_units_df.select("doc", F.col("start").alias("unit_start"))
        )
        agg_exprs = [F.collect_set("unit_start").alias("unit_starts")]
        if unit == "sentence":
            # Texts are joined twice, to compare windows and to remove spans. Pre-partition once for
            # both, unless keys may be skewed: Spark can only split a join that does its own shuffles.
            if ids_are_unique:
                keyed_df = _partition_by_doc(keyed_df)
                texts_df = keyed_df.select(
                    "doc", sanitise_text("row.text").alias("text")
                )
            windows_df = find_repeated_windows(texts_df, _window_width(min_words))
            matches_df = matches_df.unionByName(windows_df, allowMissingColumns=True)
            agg_exprs.append(merge_ranges().alias("windows"))
        duplicates_df = materialize_as_parquet(
            matches_df.groupBy("doc").agg(F.struct(*agg_exprs).alias("repeats"))
        )
    joined_df = keyed_df.join(duplicates_df, "doc", "left")
    # Only send texts that contain duplicates to the Python UDF.
    candidate_text = F.when(F.col("repeats").isNotNull(), sanitise_text("row.text"))
    cleaned = _deduplicate_text(candidate_text, F.col("repeats"), unit, min_words)
    cleaned_df = joined_df.select("row", cleaned.alias("cleaned"))
    row = F.col("row").withField("text", F.coalesce("cleaned.text", "row.text"))
    row = row.withField("removed", F.col("cleaned.removed"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def _has_unique_ids(docs: DataFrame) -> bool:
    """Return whether every ``doc_id`` is non-null and unique."""
    id_counts = docs.groupBy("doc_id").count()
    return id_counts.filter(F.isnull("doc_id") | (F.col("count") > 1)).isEmpty()


def _document_key(ids_are_unique: bool, rank: Column | None) -> Column:
    """Build the document join and sort key. It is shuffled with every digest, so keep it small."""
    key = F.col("doc_id")
    if not ids_are_unique:
        key = F.struct(
            key.isNull().alias("no_id"), key, F.xxhash64("text").alias("hash")
        )
    if rank is not None:
        key = F.struct(
            rank.isNull().alias("no_rank"), rank.alias("rank"), key.alias("id")
        )
    return key


def _partition_by_doc(df: DataFrame) -> DataFrame:
    """Partition, sort and checkpoint ``df`` so joins on ``doc`` need not shuffle or sort it."""
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Keys read from Parquet have nullable fields. Cast now, as a cast in the join would reshuffle.
    doc_key = F.col("doc").cast(df.schema["doc"].dataType.simpleString())
    partitioned_df = df.withColumn("doc", doc_key).repartition(num_partitions, "doc")
    # Disable AQE, since checkpointing an adaptive plan loses its output partitioning.
    with _temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(partitioned_df.sortWithinPartitions("doc"))


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete a step's shuffle files once its result is stored, to limit disk usage."""
    return _temporary_conf(spark, SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _hash_units(docs: DataFrame, unit: str) -> DataFrame:
    """Return ``(doc, digest, start)`` for every unit with at least one word."""
    delimiter = re.compile(UNIT_DELIMITERS[unit])

    def iter_unit_digests(texts: list[str]) -> Iterator[tuple[int, ...]]:
        for text_index, text in enumerate(texts):
            for start, end in _iter_unit_spans(text, delimiter):
                if words := _tokenize(text[start:end]):
                    digest = xxhash.xxh3_64_intdigest(" ".join(words).encode()) - 2**63
                    yield text_index, digest, start

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                text_indices, digests, starts = np.fromiter(
                    iter_unit_digests(texts), (np.int64, 3)
                ).T
                columns = [
                    batch["doc"].take(offset + text_indices),
                    digests,
                    np.int32(starts),
                ]
                yield pa.record_batch(columns, names=["doc", "digest", "start"])

    doc_type = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(hash_batches, f"doc {doc_type}, digest long, start int")


def _tokenize(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).casefold().split()


def _iter_unit_spans(text: str, delimiter: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield each unit's ``(start, end)``. A boundary depends only on its two adjacent segments."""
    start, after_fragment = 0, False
    for left, right in pairwise(
        [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
    ):
        segment = text[left:right]
        is_short = (
            len(segment.split(maxsplit=MIN_SENTENCE_WORDS - 1)) < MIN_SENTENCE_WORDS
        )
        if not (is_short and after_fragment):
            yield start, left
            start = left
        after_fragment = (
            is_short
            and "\n" not in segment
            and segment.rstrip().endswith((".", "!", "?"))
        )
    yield start, len(text)


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest. Hot digests are split to handle skew."""
    position = F.struct("doc", "start")
    scanned_df = scan(
        units, ["digest"], ["doc", "start"], earliest=min_before(position)
    )
    return scanned_df.filter(F.col("earliest") < position)


def _deduplicate_text(
    text: Column, duplicates: Column, unit: str, min_words: int
) -> Column:
    delimiter = re.compile(UNIT_DELIMITERS[unit])

    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def remove_duplicates(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            _remove_spans(t.as_py(), s.as_py(), delimiter, min_words)
            for t, s in zip(texts, spans)
        )
        return pa.array(rows, CLEANED_TEXT_TYPE, size=len(texts))

    return remove_duplicates(text, duplicates)


def _remove_spans(
    text: str | None, duplicates: dict | None, delimiter: re.Pattern, min_words: int
) -> tuple:
    if text is None:
        return None, []
    removed, stripped_length = [], len(text.strip())
    for start, end, word_count in _merge_duplicate_spans(
        text, duplicates, delimiter, _window_width(min_words)
    ):
        if end - start >= stripped_length and not (text[:start] + text[end:]).strip():
            return "", [(0, len(text))]
        if word_count < min_words:
            continue
        # Keep the line break when removing the end of a line, or two lines would be merged.
        trimmed_end = start + len(text[start:end].rstrip())
        starts_mid_line = start > 0 and text[start - 1] != "\n"
        removed.append(
            (
                start,
                (
                    trimmed_end
                    if starts_mid_line and "\n" in text[trimmed_end:end]
                    else end
                ),
            )
        )
    retained_spans = zip(
        [0, *(end for _, end in removed)], [*(start for start, _ in removed), len(text)]
    )
    return "".join(text[start:end] for start, end in retained_spans), removed


def _merge_duplicate_spans(
    text: str, duplicates: dict, delimiter: re.Pattern, width: int
) -> list[tuple[int, int, int]]:
    """Merge adjacent or overlapping duplicate spans into ``(start, end, word_count)`` passages.

    Only the start offsets of units are passed in; their ends and word counts are computed here,
    where the text is available. ``windows`` holds ranges of ``width``-word windows. Only these can
    overlap, and each already meets the length threshold, so double-counted words are harmless.
    """
    duplicate_starts = set(duplicates["unit_starts"])
    units = [
        (start, end)
        for start, end in _iter_unit_spans(text, delimiter)
        if start in duplicate_starts
    ]
    spans = [(start, end, len(_tokenize(text[start:end]))) for start, end in units]
    if windows := duplicates.get("windows"):
        offsets = [*(word.start() for word in WORD_PATTERN.finditer(text)), len(text)]
        spans += [
            (offsets[w["start"]], offsets[w["end"] - 1 + width], width) for w in windows
        ]
    passages = []
    for start, end, word_count in sorted(spans):
        if passages and start <= passages[-1][1]:
            prev_start, prev_end, prev_word_count = passages[-1]
            passages[-1] = prev_start, max(prev_end, end), prev_word_count + word_count
        else:
            passages.append((start, end, word_count))
    return passages


def _window_width(min_words: int) -> int:
    return max(min_words, MIN_RUN_WORDS)
