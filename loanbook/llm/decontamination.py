"""Detect benchmark test items that have leaked into training documents.

Spark computes the items' BM25 weights. Each document is split into overlapping passages, and each
passage queries the index for all items above a score threshold. Candidates are then verified by
n-gram overlap with their question and answer. A verbatim question or a long excerpt is a leak
regardless of score, so these are looked up in a separate exact-match index. The corpus is scanned
without a shuffle. A benchmark too large for one index is sharded, with one corpus scan per shard.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.batches import expand_ranges, map_texts, find_run_starts
from loanbook.llm.excerpts import ExcerptIndex
from loanbook.llm.expressions import sanitise_text
from loanbook.llm.rows import row_digest
from loanbook.llm.wand import BlockMaxIndex
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.workspace import materialize_as_parquet

WORD_PATTERN = re.compile(r"[^\W_]+")
UNKNOWN_WORD_ID = -1
LEAKS_SCHEMA = (
    "array<struct<item_id: long, score: double, overlap: double, question_overlap: double,"
    " answer_overlap: double, passage_start: long>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a passage contains a benchmark item.

    ``min_score`` is the minimum BM25 score, as a fraction of the item's score against itself.
    ``k1`` and ``b`` are the BM25 parameters. A word of the item is matched if it is part of an
    n-gram of ``run_words`` words that also occurs in the passage; a shorter question or answer must
    match in full. ``min_overlap`` is the minimum fraction of matched words across question and
    answer. Items shorter than ``run_words`` words are ignored, since they could match by chance.

    Regardless of score and overlap, a passage also matches if it contains ``excerpt_words``
    consecutive words of the item, or its full question, if that has at least ``run_words`` words.

    ``shard_words`` is the approximate word count per index shard. It does not affect the result.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 5
    k1: float = 1.2
    b: float = 0.75
    shard_words: int = 1_000_000
    excerpt_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` and return ``(item_id, question, answer)`` rows.

    The last sentence is the answer. A single-sentence item is a question with an empty answer.
    """
    text = sanitise_text()
    prefix = F.regexp_extract(text, r"(?s)\A.*[.?!]\s+(?=\S)", 0)
    question = F.when(prefix == "", text).otherwise(prefix)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and ``(item_id, question, answer)`` item found in it.

    In addition to ``doc_id`` and ``item_id``, each row describes the passage with the highest
    ``overlap`` (the earliest on ties): its ``score``, ``question_overlap`` and ``answer_overlap``
    (null if that part of the item is empty), and its word offset, ``passage_start``.

    Case and punctuation are ignored. Null texts, questions and answers are treated as empty. Texts
    are never truncated. IDs are only labels and may be null. Duplicate items are counted once,
    while duplicate documents are each reported.
    """
    shard_results = [
        materialize_as_parquet(docs.select("doc_id", F.inline(leaks)))
        for leaks in _leaks_by_shard(items, criteria)
    ]
    return union_all(shard_results)


def drop_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving all other rows unchanged."""
    for shard, leaks in enumerate(_leaks_by_shard(items, criteria)):
        # Materialize the previous shard's output so each task holds only one index at a time.
        docs = (materialize_as_parquet(docs) if shard else docs).filter(
            F.size(leaks) == 0
        )
    return docs


def _leaks_by_shard(items: DataFrame, criteria: LeakCriteria) -> Iterator[Column]:
    """Yield one column per index shard, containing the leaks that shard finds in ``text``."""
    token_cols = {
        col_name: map_texts(
            lambda texts: [_tokenize(text) for text in texts], "array<string>", col_name
        )
        for col_name in ("question", "answer")
    }
    tokenized = items.withColumns(token_cols).select(
        F.col("item_id").cast("long"), *token_cols
    )
    length = F.size("question") + F.size("answer")
    tokenized = tokenized.withColumns({"item": row_digest(tokenized), "length": length})
    tokenized = materialize_as_parquet(tokenized.distinct()).filter(
        F.col("length") >= criteria.run_words
    )
    num_items, total_words, max_length = tokenized.agg(
        F.count("*"), F.sum("length"), F.max("length")
    ).first()
    if not num_items:
        yield F.array().cast(LEAKS_SCHEMA)
        return

    num_shards = math.ceil(total_words / criteria.shard_words)
    indexed = tokenized.join(
        _postings(tokenized, num_items, total_words / num_items, criteria), "item"
    )
    indexed = materialize_as_parquet(
        indexed.withColumn("shard", F.pmod(F.hash("item"), F.lit(num_shards)))
    )
    for shard in range(num_shards):
        if len(shard_items := indexed.filter(F.col("shard") == shard).toArrow()):
            yield map_texts(
                _ShardSearcher(shard_items, max_length, criteria), LEAKS_SCHEMA
            )


def _postings(
    items: DataFrame, num_items: int, mean_length: float, criteria: LeakCriteria
) -> DataFrame:
    """Compute each item's BM25 term weights, normalised so that the item's own text scores 1."""
    terms = items.select(
        "item", "length", F.explode(F.concat("question", "answer")).alias("term")
    )
    term_freqs = materialize_as_parquet(
        terms.groupBy("item", "length", "term").agg(F.count("*").alias("uses"))
    )
    idf = F.log1p((num_items - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_idfs = materialize_as_parquet(
        term_freqs.groupBy("term").agg(idf.alias("rarity"))
    )
    length_norm = criteria.k1 * (
        1 - criteria.b + criteria.b * F.col("length") / mean_length
    )
    weight = (
        F.col("rarity")
        * F.col("uses")
        * (criteria.k1 + 1)
        / (F.col("uses") + length_norm)
    )
    normalised = F.transform(
        "postings", lambda p: p.withField("weight", p.weight / F.col("total"))
    )
    return (
        lookup_join(term_freqs, term_idfs, "term", spread_by="item")
        .withColumn("weight", weight)
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("term", "weight")).alias("postings"),
            F.sum("weight").alias("total"),
        )
        .select("item", normalised.alias("postings"))
    )


class _ShardSearcher:
    """Searches texts for the benchmark items in one shard.

    Passages are sliding windows of ``2 * stride`` words that start every ``stride`` words, so an
    item of up to ``stride`` words is fully contained in at least one passage.
    """

    def __init__(self, items: pa.Table, stride: int, criteria: LeakCriteria) -> None:
        self._stride, self._criteria = stride, criteria
        postings_by_item = items["postings"].combine_chunks()
        postings = postings_by_item.flatten()
        terms = postings.field("term").dictionary_encode()
        self._terms = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        self._postings = (
            terms.indices.to_numpy().astype(np.int64),
            pc.list_parent_indices(postings_by_item).to_numpy(),
            postings.field("weight").to_numpy(),
        )
        self._index = BlockMaxIndex(*self._postings)
        self._ids = items["item_id"].to_pylist()
        self._questions, self._answers = (
            [[self._terms[word] for word in words.as_py()] for words in items[col_name]]
            for col_name in ("question", "answer")
        )
        self._excerpts = ExcerptIndex(
            (item, excerpt)
            for item, parts in enumerate(zip(self._questions, self._answers))
            for excerpt in _excerpts(*parts, criteria)
        )

    def __call__(self, texts: list[str]) -> list[list[dict]]:
        encoded = [self._numbered(text) for text in texts]
        word_ids = np.concatenate(encoded)
        lengths = np.array([len(text) for text in encoded])
        passage_counts = np.maximum((lengths - 1) // self._stride, 1)
        doc_idx, idx_in_doc = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        offsets = idx_in_doc * self._stride
        doc_ends = np.cumsum(lengths)[doc_idx]
        starts = doc_ends - lengths[doc_idx] + offsets
        stops = np.minimum(starts + 2 * self._stride, doc_ends)

        leaks_by_doc = [{} for _ in texts]
        queries = self._queries(word_ids, starts, stops)
        candidates = self._index.search(*queries, self._criteria.min_score)
        scores = {(passage, item): score for passage, item, score in candidates}
        excerpt_matches = set(self._excerpts.search(word_ids, starts, stops))
        for passage, item in sorted(excerpt_matches.union(scores)):
            best_by_item, passage_words = (
                leaks_by_doc[doc_idx[passage]],
                word_ids[starts[passage] : stops[passage]],
            )
            leak = self._verify(
                item, passage_words.tolist(), (passage, item) in excerpt_matches
            )
            if leak and (
                item not in best_by_item
                or leak["overlap"] > best_by_item[item]["overlap"]
            ):
                score = scores.get((passage, item)) or self._score(item, passage_words)
                best_by_item[item] = {
                    **leak,
                    "score": round(score, 9),
                    "passage_start": offsets[passage],
                }
        return [list(best_by_item.values()) for best_by_item in leaks_by_doc]

    def _numbered(self, text: str) -> np.ndarray:
        return np.fromiter(
            map(self._terms.get, _tokenize(text), repeat(UNKNOWN_WORD_ID)), np.int32
        )

    def _queries(
        self, word_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's distinct in-vocabulary terms as ``(passages, terms)`` arrays."""
        in_vocab = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
        passage_idx, word_idx = expand_ranges(
            in_vocab.searchsorted(starts), in_vocab.searchsorted(stops)
        )
        pairs = np.sort(passage_idx * len(self._terms) + word_ids[in_vocab][word_idx])
        return np.divmod(pairs[find_run_starts(pairs)], len(self._terms))

    def _score(self, item: int, passage: np.ndarray) -> float:
        terms, items, weights = self._postings
        item_slice = slice(*items.searchsorted([item, item + 1]))
        return float(weights[item_slice][np.isin(terms[item_slice], passage)].sum())

    def _verify(
        self, item: int, passage: list[int], has_excerpt_match: bool
    ) -> dict | None:
        question = self._questions[item]
        answer = self._answers[item]
        question_matches, answer_matches = (
            _count_matched_words(part, passage, self._criteria.run_words)
            for part in (question, answer)
        )
        overlap = (question_matches + answer_matches) / (len(question) + len(answer))
        below_threshold = (
            overlap < self._criteria.min_overlap
            or question_matches + answer_matches < self._criteria.run_words
        )
        if below_threshold and not has_excerpt_match:
            return None
        return {
            "item_id": self._ids[item],
            "overlap": overlap,
            "question_overlap": question_matches / len(question) if question else None,
            "answer_overlap": answer_matches / len(answer) if answer else None,
        }


def _tokenize(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.casefold())


def _excerpts(
    question: list[int], answer: list[int], criteria: LeakCriteria
) -> set[tuple[int, ...]]:
    """Return the n-grams for which a single exact match is enough to flag the item as leaked."""
    word_ids = question + answer
    excerpts = set(
        zip(*(word_ids[offset:] for offset in range(criteria.excerpt_words)))
    )
    if criteria.run_words <= len(question) < criteria.excerpt_words:
        excerpts.add(tuple(question))
    return excerpts


def _count_matched_words(
    word_ids: list[int], passage: list[int], ngram_size: int
) -> int:
    """Count the words in ``word_ids`` covered by an n-gram that also occurs in ``passage``."""
    n = min(ngram_size, len(word_ids))
    passage_ngrams = set(zip(*(passage[offset:] for offset in range(n))))
    ngrams = enumerate(zip(*(word_ids[offset:] for offset in range(n))))
    return len(
        {
            start + offset
            for start, ngram in ngrams
            if ngram in passage_ngrams
            for offset in range(n)
        }
    )
