"""Tests that stored prefix token counts match encoding each prefix independently."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import jobs, tokens
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
)

FRAGMENTS = [
    *"we're I'll they've it's 'r '' token izat ion aaaa 12345 ... é ß 漢字 🙂 𝒜 ²".split(),
    *["<|endoftext|>", "<|endof"],
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\x1c",
        "\x00",
        "\u0558",
        "\u0301",
    ],
]


@pytest.fixture(scope="module")
def vocabulary():
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def count(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_and_truncation_match_reference_tokenizer(
    spark, vocabulary, count
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    counts_df = tokens.with_prefix_counts(
        make_documents(spark, enumerate(texts)).coalesce(1), vocabulary
    )
    columns = (
        tokens.PREFIX_COUNTS_COLUMN,
        tokens.truncate_to_budget(9),
        tokens.token_count(F.lit(7)),
    )
    for text, counts, truncated, prefix_count in collect_rows(
        counts_df, "text", *columns
    ):
        expected = [count(text[:length]) for length in range(len(text) + 1)]
        assert counts == expected, text
        assert (
            truncated
            == text[
                : max(
                    length for length, n_tokens in enumerate(expected) if n_tokens <= 9
                )
            ]
        )
        assert prefix_count == count(text[:7])


def test_job_matches_reference_tokenizer(spark, sample_book, count):
    texts = collect_rows(jobs.table(spark, sample_book), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n_tokens := count(text), n_tokens > 512)
        for doc_id, text in texts
    ]
    result_df = jobs.token_counts(spark, sample_book)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )


def test_handles_edge_cases(odd_docs, no_docs, vocabulary, count):
    counts_df = tokens.with_prefix_counts(odd_docs, vocabulary)
    actual = collect_rows(
        counts_df.select("doc_id", tokens.token_count(), tokens.truncate_to_budget(0))
    )
    assert_same_rows(
        actual,
        [(doc_id, count(text), text and "") for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert_extra_columns_preserved(counts_df, tokens.PREFIX_COUNTS_COLUMN)
    assert tokens.with_prefix_counts(no_docs, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(no_docs, vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.with_prefix_counts(
            no_docs, str(Path(vocabulary).with_name("word_bpe_49k.json"))
        )
