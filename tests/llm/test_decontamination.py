"""Tests that benchmark leaks are detected at any offset and clean documents are retained."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import jobs, wand
from loanbook.llm.decontamination import (
    LeakCriteria,
    drop_leaks,
    find_leaks,
    split_items,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)

BENCHMARK_ITEMS = [
    (n, generate_text(12 + 3 * n, 1000 + n), generate_text(3, 2000 + n))
    for n in range(12)
]


def items(spark, rows):
    return spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    ).coalesce(1)


@pytest.mark.parametrize("block_items", [1, 4, 16])
@pytest.mark.parametrize("threshold", [0.3, 2.0, 4.0])
def test_wand_matches_exhaustive_scoring(monkeypatch, block_items, threshold):
    monkeypatch.setattr(wand, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(wand, "LANES_PER_STEP", 300)
    rng = np.random.default_rng(0)
    term_mask = (rng.random((50, 50)) < np.linspace(0.9, 0.02, 50)[:, None]) | np.eye(
        50, dtype=bool
    )
    weights = rng.random((50, 50)) * term_mask
    queries = rng.random((80, 50)) < 0.2
    index = wand.BlockMaxIndex(*np.nonzero(term_mask), weights[term_mask])
    scores = queries @ weights
    expected = [
        (int(q), int(i), float(scores[q, i]))
        for q, i in np.argwhere(scores >= threshold)
    ]
    assert 0 < len(expected) < scores.size
    assert_same_rows(list(index.search(*np.nonzero(queries), threshold)), expected)


def test_detects_item_at_any_offset_regardless_of_sharding(spark):
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, n),
                    *BENCHMARK_ITEMS[n % 12][1:],
                    generate_text(n % 5, 0),
                ]
            ),
        )
        for n in range(200)
    ]
    docs = make_documents(spark, [*rows, (200, generate_text(500, 777))]).coalesce(2)
    for criteria in (LeakCriteria(), LeakCriteria(shard_words=150)):
        leaks = find_leaks(docs, items(spark, BENCHMARK_ITEMS), criteria)
        actual = collect_rows(
            leaks, "doc_id", "item_id", "score", "question_overlap", "answer_overlap"
        )
        assert sorted(actual) == [(n, n % 12, 1, 1, 1) for n in range(200)]
    assert collect_rows(
        drop_leaks(docs, items(spark, BENCHMARK_ITEMS), criteria), "doc_id"
    ) == [(200,)]


def test_edits_are_tolerated_but_word_order_is_verified(spark):
    _, question, answer = BENCHMARK_ITEMS[6]
    words = question.split()
    texts = [
        f"Q: {question.upper().replace(' ', ' — ')}?\nThe answer is: {answer}",
        question,
        " ".join([*words[:15], "other", *words[16:], answer]),
        " ".join([*random.Random(0).sample(words, len(words)), answer]),
        " ".join(words[:8]),
    ]
    leaks = find_leaks(
        make_documents(spark, enumerate(texts)), items(spark, BENCHMARK_ITEMS)
    )
    actual = collect_rows(leaks, "doc_id", "question_overlap", "answer_overlap")
    assert sorted(actual) == [(0, 1, 1), (1, 1, 0), (2, 29 / 30, 1)]

    term_freqs = [
        Counter(f"{q} {a}".replace(".", "").split()) for _, q, a in BENCHMARK_ITEMS
    ]
    length_norm = 1.2 * (
        0.25 + 0.75 * term_freqs[6].total() / np.mean([tf.total() for tf in term_freqs])
    )

    def bm25(terms):
        doc_freqs = {term: sum(term in tf for tf in term_freqs) for term in terms}
        idf = {
            term: math.log(1 + (12 - n + 0.5) / (n + 0.5))
            for term, n in doc_freqs.items()
        }
        return sum(
            idf[t] * term_freqs[6][t] / (term_freqs[6][t] + length_norm)
            for t in doc_freqs
        )

    expected = bm25(question.replace(".", "").split()) / bm25(term_freqs[6])
    assert dict(collect_rows(leaks, "doc_id", "score"))[1] == pytest.approx(expected)


def test_detects_full_question_or_long_excerpt_below_min_score(spark):
    question = generate_text(6, 3000)
    answer = generate_text(120, 3001)
    words = f"{question} {answer}".split()
    excerpts = [
        words[:6],
        words[40:53],
        words[-29:],
        words[1:14],
        words[:5],
        words[40:52],
    ]
    texts = [
        " ".join([generate_text(120 * n, n), *excerpt, generate_text(9, 9)])
        for n, excerpt in enumerate(excerpts)
    ]
    excerpt_halves = [" ".join(words[60:70]), " ".join(words[70:80])]
    docs = make_documents(spark, enumerate(texts + excerpt_halves)).coalesce(1)
    benchmark = items(spark, [*BENCHMARK_ITEMS, (12, question, answer)])
    leaks = sorted(
        collect_rows(
            find_leaks(docs, benchmark), "doc_id", "item_id", "overlap", "score"
        )
    )
    expected = [
        (n, 12, len(excerpt) / len(words)) for n, excerpt in enumerate(excerpts[:4])
    ]
    assert [leak[:3] for leak in leaks] == expected
    assert all(0 < score < LeakCriteria().min_score for *_, score in leaks)
    assert sorted(collect_rows(drop_leaks(docs, benchmark), "doc_id")) == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_job_matches_substring_search(spark, sample_book):
    texts = collect_rows(jobs.table(spark, sample_book), "doc_id", "text")
    benchmark = collect_rows(jobs.table(spark, sample_book, "benchmark"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in benchmark
        if item_text in text
    ]
    actual = collect_rows(jobs.benchmark_leaks(spark, sample_book), "doc_id", "item_id")
    assert expected and sorted(actual) == sorted(expected)


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = enumerate(["One. Why?\nBecause.", "Just this. ", None])
    result = split_items(spark.createDataFrame(texts, "item_id long, text string"))
    assert collect_rows(result) == [
        (0, "One. Why?\n", "Because."),
        (1, "Just this. ", ""),
        (2, "", ""),
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    prefix_item = (1, generate_text(20, 1), None)
    suffix_item = (None, None, LONG_TEXT[-200:].split(" ", 1)[1])
    benchmark = items(
        spark, [prefix_item, prefix_item, suffix_item, (2, None, None), (3, "123", "")]
    )
    leaks = collect_rows(
        find_leaks(odd_docs, benchmark), "doc_id", "item_id", "answer_overlap"
    )
    assert_same_rows(leaks, [(1, 1, None), (1, 1, None), (5, None, 1.0)])
    clean_docs = drop_leaks(odd_docs, benchmark)
    assert clean_docs.count() == len(EDGE_CASE_ROWS) - 3
    assert_extra_columns_preserved(clean_docs)


def test_handles_empty_input(spark, odd_docs, no_docs):
    assert find_leaks(no_docs, items(spark, BENCHMARK_ITEMS)).isEmpty()
    assert find_leaks(odd_docs, items(spark, [])).isEmpty()
    assert drop_leaks(odd_docs, items(spark, [])).count() == len(EDGE_CASE_ROWS)
