"""Tests that passage deduplication keeps first occurrences and reports the removed spans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.passages import remove_repeated_passages
from loanbook.llm.word_runs import merge_ranges
from tests.helpers import assert_same_rows, physical_plan, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def run_passage_removal(spark, texts, **options):
    result = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), **options
    )
    return [
        row[1:] for row in sorted(collect_rows(result, "doc_id", "text", "removed"))
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_line_dedup_matches_sequential_reference_on_skewed_data(spark):
    rng = random.Random(0)
    lines = [generate_text(3, seed) + "\n" for seed in range(500)] + [
        "a very common line\n"
    ] * 250
    texts = ["".join(rng.choices(lines, k=6)) for _ in range(300)]
    seen, expected = set(), []
    for text in texts:
        new_lines = [
            line for line in dict.fromkeys(text.splitlines(True)) if line not in seen
        ]
        seen.update(new_lines)
        expected.append("".join(new_lines))
    assert [
        text for text, _ in run_passage_removal(spark, texts, unit="line", min_words=1)
    ] == expected


def test_units_are_normalized_and_offsets_count_original_code_points(spark):
    texts = ["Café au\nlait\n\nonce", "🙂🙂\n \nCAFÉ  AU LAIT\n\ntwice"]
    actual = run_passage_removal(spark, texts, unit="paragraph", min_words=1)
    assert actual == [(texts[0], []), ("🙂🙂\n \ntwice", [(5, 21)])]


def test_removes_inline_duplicate_passage_but_keeps_short_phrase(spark):
    passage = generate_text(56, 0)
    texts = [
        f"Read more.\nFirst. {passage} Last.",
        f"Read more.\nOther. {passage}\nEnd.",
    ]
    span = (18, 18 + len(passage))
    assert run_passage_removal(spark, texts) == [
        (texts[0], []),
        ("Read more.\nOther. \nEnd.", [span]),
    ]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("sentence_words", [24, 200])
def test_removes_mid_sentence_duplicate_at_exact_word_boundaries(spark, sentence_words):
    texts, expected = [], []
    for length in [29, 30, *range(51, 61)]:
        raw_words = generate_text(100, length).replace(".", "").split()
        words = [
            word + "." * (n % sentence_words == 0)
            for n, word in enumerate(raw_words, 1)
        ]
        prefix = generate_text(5, 100 + length) + " "
        suffix = generate_text(5, 200 + length)
        duplicate = prefix + " ".join(words[5 : 5 + length]).upper() + " " + suffix
        # The passage's middle sentence first occurs without its surrounding context.
        earlier_texts = [
            " ".join(words[24:48]) + "\n" + generate_text(5, 300 + length),
            " ".join(words),
        ]
        deduped = (prefix + suffix, [(len(prefix), len(duplicate) - len(suffix))])
        texts += [*earlier_texts, duplicate]
        expected += [
            *((text, []) for text in earlier_texts),
            deduped if length >= 30 else (duplicate, []),
        ]
    assert run_passage_removal(spark, texts) == expected


def test_word_level_dedup_matches_sliding_window_reference(spark):
    rng = random.Random(0)
    pool = generate_text(300, 0).replace(".", "").split() + ["la", "di"] * 30
    starts = [rng.choices(range(len(pool)), k=3) for _ in range(100)]
    docs = [
        [w for n in offsets for w in pool[n : n + rng.randint(20, 70)]]
        for offsets in starts
    ]
    seen, expected = set(), []
    for words in docs:
        removed_indices = set()
        for n in range(len(words) - 29):
            if (window := tuple(words[n : n + 30])) in seen:
                removed_indices.update(range(n, n + 30))
            seen.add(window)
        expected.append(
            [word for n, word in enumerate(words) if n not in removed_indices]
        )
    assert [
        text.split() for text, _ in run_passage_removal(spark, map(" ".join, docs))
    ] == expected


def test_removes_fully_duplicated_short_text(spark):
    short_text = generate_text(12, 0)
    texts = [short_text, f"\n{short_text}\n", f"{short_text}\n{generate_text(5, 1)}"]
    assert run_passage_removal(spark, texts) == [
        (short_text, []),
        ("", [(0, len(short_text) + 2)]),
        (texts[2], []),
    ]


def test_keeps_reordered_exclamations_but_removes_exact_duplicate(spark):
    words = [f"{word.strip('.')}!!" for word in generate_text(60, 0).split()]
    texts = [" ".join(words), " ".join(reversed(words)), " ".join(words)]
    assert [text for text, _ in run_passage_removal(spark, texts)] == [*texts[:2], ""]


def test_orders_occurrences_by_rank_then_id_with_nulls_last(spark):
    docs = make_documents(
        spark, [(0, "x", None), (None, "x", "a"), (1, "x", "b"), (2, "x", "a")]
    )
    result = remove_repeated_passages(docs, min_words=1, rank=F.col("lang"))
    assert dict(collect_rows(result, "doc_id", "text")) == {
        0: "",
        None: "",
        1: "",
        2: "x",
    }


def test_job_empties_duplicates_and_removed_spans_reconstruct_originals(
    spark, sample_book
):
    originals = dict(
        sorted(collect_rows(jobs.table(spark, sample_book), "doc_id", "text"))
    )
    first_id_by_text = {text: doc_id for doc_id, text in reversed(originals.items())}
    actual = collect_rows(jobs.repeated_passages(spark, sample_book))
    assert len(actual) == len(originals)
    for doc_id, text, removed, removed_chars in actual:
        original = originals[doc_id]
        assert len(text) + removed_chars == len(original)
        if first_id_by_text[original] < doc_id and len(original.split()) >= 30:
            assert text == ""
        for start, end in removed:
            text = text[:start] + original[start:end] + text[start:]
        assert text == original


def test_edge_case_rows_are_not_deduplicated_against_themselves(odd_docs, no_docs):
    result = remove_repeated_passages(odd_docs)
    expected = [(*row[:2], []) for row in EDGE_CASE_ROWS]
    assert_same_rows(collect_rows(result, "doc_id", "text", "removed"), expected)
    assert_extra_columns_preserved(result, "removed")
    assert remove_repeated_passages(no_docs).isEmpty()


def test_documents_with_unique_ids_are_not_keyed_by_text_hash(spark):
    result = remove_repeated_passages(
        make_documents(spark, [(2, "x"), (1, "x")]), unit="line"
    )
    assert "xxhash64" not in physical_plan(result)
    assert dict(collect_rows(result, "doc_id", "text")) == {1: "x", 2: ""}


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("ids", [(1, 2, 3, 4, 5), (1, None, 3, 4, 5), (1, 2, 2, 2, 2)])
def test_removes_only_later_occurrence_with_unique_null_or_duplicate_ids(spark, ids):
    passage = generate_text(45, 0)
    prefix = generate_text(5, 1) + " "
    texts = [passage, prefix + passage, generate_text(60, 2), "", None]
    expected = [(doc_id, text, []) for doc_id, text in zip(ids, texts)]
    expected[1] = (ids[1], prefix, [(len(prefix), len(texts[1]))])
    result = remove_repeated_passages(make_documents(spark, zip(ids, texts)))
    rows = [
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in result.collect()
    ]
    assert_same_rows(rows, expected)


def test_merges_adjacent_and_duplicate_ranges(spark):
    ranges = [(9, 10), (0, 3), (4, 8), (3, 4), (0, 3), (12, 20), (20, 21)]
    merged = spark.createDataFrame(ranges, "start int, end int").agg(merge_ranges())
    assert [(r.start, r.end) for r in merged.first()[0]] == [(0, 8), (9, 10), (12, 21)]


def test_counts_words_per_unit_without_whitespace_separators(spark):
    texts = ["甲。乙。丙。", "丁。甲。乙。丙。戊。", "己。甲。乙。庚。"]
    expected = [(texts[0], []), ("丁。戊。", [(2, 8)]), (texts[2], [])]
    assert run_passage_removal(spark, texts, min_words=3) == expected


def shuffles_documents(df):
    """Return whether the final step of the plan shuffles full document rows."""
    return bool(re.search(r"\) Exchange\nInput .*\brow#", physical_plan(df)))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("ranked", [False, True])
def test_span_removal_does_not_reshuffle_documents(spark, ranked):
    text = generate_text(40, 0)
    docs = with_clashing_columns(
        make_documents(spark, [(1, text, None), (2, text, "a"), (3, None)])
    )
    result = remove_repeated_passages(docs, rank=F.col("lang") if ranked else None)
    assert not shuffles_documents(result)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    first_id, duplicate_id = (2, 1) if ranked else (1, 2)
    assert dict(collect_rows(result, "doc_id", "text")) == {
        first_id: text,
        duplicate_id: "",
        3: None,
    }
    assert_extra_columns_preserved(result, "removed")


@pytest.mark.usefixtures("no_broadcasts")
def test_heavily_duplicated_row_triggers_skew_join(spark):
    text = generate_text(40, 0)
    docs = make_documents(spark, [(1, text), *[(2, text)] * 2000]).repartition(4)
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, skew_conf):
        result = remove_repeated_passages(docs)
        assert Counter(row[:2] for row in collect_rows(result)) == {
            (1, text): 1,
            (2, ""): 2000,
        }
    assert "skew=true" in physical_plan(result)
