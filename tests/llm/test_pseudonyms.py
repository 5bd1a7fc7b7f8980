"""Tests that pseudonymisation is format-preserving, consistent, and reversible with the key."""

import random
import re
from datetime import date, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.pseudonyms import feistel, pseudonymise, restore
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_documents,
)

# The key and all PII in this file are synthetic test data.
KEY = "a key for tests"
PII_SAMPLES = {
    "Zoé.Doe+7@mail.example.com": "email",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
}


def rewrite_texts(spark, texts, transform=pseudonymise, key=KEY):
    return [
        text
        for (text,) in collect_rows(
            transform(make_documents(spark, enumerate(texts)), key), "text"
        )
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def luhn_checksum(text):
    weighted_digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(extract_digits(text)[::-1])
    ]
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def test_feistel_is_invertible_permutation(spark):
    domain = [list(value) for value in product(range(7), range(10), range(3))]
    values_df = spark.createDataFrame(zip(domain), "v array<int>")
    radices = F.lit([7, 10, 3])
    permuted_df = values_df.withColumn("moved", feistel(F.col("v"), radices, KEY))
    actual = collect_rows(
        permuted_df.withColumn(
            "back", feistel(F.col("moved"), radices, KEY, inverse=True)
        )
    )
    assert (
        sorted(permuted for _, permuted, _ in actual)
        == domain
        == [restored for *_, restored in actual]
    )
    assert sum(value == permuted for value, permuted, _ in actual) < 6


def test_pseudonyms_preserve_format_and_are_consistent(spark):
    texts = [*PII_SAMPLES, *(f"({value}), or {value}." for value in PII_SAMPLES)]
    actual = collect_rows(
        pseudonymise(make_documents(spark, enumerate(texts)), KEY), "text", "replaced"
    )
    pseudonyms = {value: text for value, (text, _) in zip(PII_SAMPLES, actual)}
    for (value, pii_type), sentence_row in zip(
        PII_SAMPLES.items(), actual[len(PII_SAMPLES) :], strict=True
    ):
        assert sentence_row == (
            f"({pseudonyms[value]}), or {pseudonyms[value]}.",
            [pii_type, pii_type],
        )
        formats = [
            re.sub(r"\d", "9", re.sub(r"[^\W\d]", "a", v))
            for v in (value, pseudonyms[value])
        ]
        assert pseudonyms[value] != value and (
            pii_type == "ipv4" or formats[0] == formats[1]
        )
        assert pii_type != "card" or luhn_checksum(pseudonyms[value]) == luhn_checksum(
            value
        )
    assert IPv4Address(pseudonyms["192.0.2.17"])
    pseudonym_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["02/29/1984"], pseudonyms["29.02.1984"]) == (
        f"{pseudonym_date:%m/%d/%Y}",
        f"{pseudonym_date:%d.%m.%Y}",
    )
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert not set(rewrite_texts(spark, PII_SAMPLES, key="another")) & set(
        pseudonyms.values()
    )


def test_ibans_preserve_country_and_checksum_with_or_without_spaces(spark):
    def iban_checksum(iban):
        return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97

    spaced = [
        f"GB{check_digits:02} WEST 1234 5698 7654 32" for check_digits in range(2, 99)
    ]
    spaced += [
        "DE89 3704 0044 0532 0130 00",
        "BE68 5390 0754 7034",
        "NO93 8601 1117 947",
    ]
    compact = [iban.replace(" ", "") for iban in spaced]
    pseudonyms = rewrite_texts(spark, compact + spaced)
    for iban, pseudonym, spaced_pseudonym in zip(
        compact, pseudonyms, pseudonyms[len(compact) :]
    ):
        assert pseudonym != iban and pseudonym == spaced_pseudonym.replace(" ", "")
        assert (pseudonym[:2], iban_checksum(pseudonym)) == (
            iban[:2],
            iban_checksum(iban),
        )
    assert rewrite_texts(spark, pseudonyms, restore) == compact + spaced


def test_invalid_values_are_unchanged(spark):
    texts = [
        "2023-02-29 1899-12-31 13/13/2020 666-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5",
        f"1700000000001 3.1415926535897932 x4111111111111111 me@home commit {'ab12' * 10}",
    ]
    assert rewrite_texts(spark, texts) == texts


def test_random_values_round_trip_with_key(spark):
    randrange = random.Random(0).randrange
    texts = [
        f"{date(1900, 1, 1) + timedelta(randrange(73_049))}T10:00 {IPv4Address(randrange(2**32))}, "
        f"{randrange(1, 900):03}-{randrange(1, 100):02}-{randrange(1, 10_000):04}; {randrange(10**16):016} "
        f'token = "{randrange(16**40):040x}" KEY: {randrange(16**32):032X}'
        for _ in range(500)
    ]
    pseudonymised = rewrite_texts(spark, texts)
    unchanged_words = [
        set(a.split()) & set(b.split()) for a, b in zip(texts, pseudonymised)
    ]
    assert sum(len(words - {"token", "=", "KEY:"}) for words in unchanged_words) < 5
    assert rewrite_texts(spark, pseudonymised, restore) == texts


def test_job_replaces_all_pii_and_is_reversible(spark, sample_book):
    originals = dict(collect_rows(jobs.table(spark, sample_book), "doc_id", "text"))
    result_df = jobs.pseudonymised_texts(spark, sample_book)
    assert_no_python_udfs(result_df)
    pii_pattern = re.compile(
        r"\w+@\S+com|\b\d{16}\b|\(\d+\) 555-\d+|\d+(?:\.\d+){3}|\b[0-9a-f]{40}\b"
    )
    for doc_id, text, n_replaced in collect_rows(
        result_df, "doc_id", "text", "n_replaced"
    ):
        pii_values = pii_pattern.findall(originals[doc_id])
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
    assert (
        dict(collect_rows(restore(result_df, jobs.TRIAL_KEY), "doc_id", "text"))
        == originals
    )


def test_handles_edge_cases(odd_docs, no_docs):
    result_df = pseudonymise(odd_docs, KEY)
    expected = [(*row[:2], []) for row in EDGE_CASE_ROWS]
    assert_same_rows(collect_rows(result_df, "doc_id", "text", "replaced"), expected)
    assert_extra_columns_preserved(result_df, "replaced")
    assert pseudonymise(no_docs, KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(no_docs, "")
