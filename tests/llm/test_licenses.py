"""Tests for the license classifier on notices outside its training set."""

import re

import pytest

from loanbook.llm import jobs
from loanbook.llm.licenses import LicenseModel
from tests.helpers import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_documents,
    generate_text,
)

# Synthetic examples; none of these sentences appears in the training notices.
HELD_OUT_NOTICES = {
    "Our code is released under the MIT License (see the file COPYING).": "mit",
    "The whole toolkit is licensed under the Apache License, Version 2.0, by us.": "apache",
    "These scripts are distributed under the GNU General Public License v3.": "gpl",
    "This plugin is published under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License 3.": "agpl",
    "Photos here are licensed under CC BY-NC-SA 4.0 by their makers.": "cc-by-nc",
    "Maps are released under CC BY-SA 3.0 since 2012.": "cc-by-sa",
    "The dataset is published under CC BY 4.0 for everyone.": "cc-by",
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": "bsd",
    "Each module is distributed under the Mozilla Public License.": "mpl",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED worldwide.": "proprietary",
    "Icons are released under CC0 1.0 Universal, so enjoy.": "public-domain",
    "The general manager lost his license after a public hearing.": None,
    "We reserved a table, and all of us sat under the trees.": None,
    "Version 2.0 of the game was released last spring.": None,
    "An Apache helicopter flew over the MIT campus.": None,
    "This font is licensed under the Open Font License.": None,
}
# Synthetic examples; none of these sentences contains a complete training notice.
FREE_FORM_NOTICES = {
    "This code is available under the MIT License.": "mit",
    "The library is MIT-licensed.": "mit",
    "You may use these files under the terms of the Apache License 2.0.": "apache",
    "The tool is covered by version 3 of the GNU General Public License.": "gpl",
    "The plugin comes under the GNU Lesser General Public Licence.": "lgpl",
    "We share our photos under CC BY-NC 4.0.": "cc-by-nc",
    "The parser is provided to you under a 3-clause BSD license.": "bsd",
    "This code is not available under the MIT License.": None,
    "This code isn't currently available under the MIT License.": None,
    "The MIT License is shorter than most.": None,
    "A guide is available. Under the GNU General Public License, authors have duties.": None,
}


@pytest.fixture(scope="module")
def model(spark, sample_book):
    return LicenseModel.train(jobs.table(spark, sample_book))


def test_classifies_held_out_notices(spark, model):
    actual = collect_rows(
        model.scan(make_documents(spark, enumerate(HELD_OUT_NOTICES))),
        "licenses",
        "notices",
    )
    assert [licenses for licenses, _ in actual] == [
        [f] if f else [] for f in HELD_OUT_NOTICES.values()
    ]
    probabilities = [notices[0].probability for licenses, notices in actual if licenses]
    assert sum(probabilities) / len(probabilities) > 0.9


def test_grant_phrase_with_license_name_confirms_notice(spark, model):
    actual = collect_rows(
        model.scan(make_documents(spark, enumerate(FREE_FORM_NOTICES))),
        "text",
        "licenses",
    )
    assert dict(actual) == {
        text: [family] if family else [] for text, family in FREE_FORM_NOTICES.items()
    }


def test_detects_wrapped_embedded_and_trailing_notices(spark, model):
    wrapped = "# Redistribution and use in source and binary forms, with or without\n#"
    texts = [
        f"{wrapped} modification, are permitted provided that the\n# following conditions are met",
        f"{generate_text(200, 1)} Released under the MIT License. {generate_text(200, 2)}",
        f"All rights reserved.\n{LONG_TEXT.title()}\nLicensed under GPLv3.",
    ]
    result = model.scan(make_documents(spark, enumerate(texts)))
    assert collect_rows(result, "licenses", "notices.paragraph") == [
        (["bsd"], [0]),
        (["mit"], [0]),
        (["gpl", "proprietary"], [0, 2]),
    ]


def test_prediction_without_similar_template_is_not_confirmed(spark, model):
    docs = make_documents(
        spark, [(0, "An essay on the GNU Lesser General Public License.")]
    )
    ((licenses, (notice,)),) = collect_rows(model.scan(docs), "licenses", "notices")
    assert (licenses, notice.family, notice.confirmed) == ([], "lgpl", False)


def test_job_matches_keyword_search(spark, sample_book):
    keywords = {
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
        "GNU": "gpl",
        "MIT License": "mit",
    }
    keywords["rights reserved"] = "proprietary"
    expected = {
        doc_id: sorted(
            {keywords[word] for word in re.findall("|".join(keywords), text)}
        )
        for doc_id, text in collect_rows(
            jobs.table(spark, sample_book), "doc_id", "text"
        )
    }
    result = jobs.license_findings(spark, sample_book)
    assert_no_python_udfs(result)
    assert dict(collect_rows(result, "doc_id", "licenses")) == expected


def test_handles_edge_case_rows(odd_docs):
    result = LicenseModel.train(odd_docs).scan(odd_docs)
    assert collect_rows(result, "licenses", "notices") == [([], [])] * len(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(result, "notices")


def test_handles_empty_input(no_docs):
    assert LicenseModel.train(no_docs).scan(no_docs).isEmpty()
