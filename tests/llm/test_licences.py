"""Test licence detection on the sample corpus and on held-out licence statements."""

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_duplicate_rows,
)
from tests.support import rows_of, collect_sorted_tuples
from trunkline.llm import queries
from trunkline.llm.licences import (
    _TemplateMatcher,
    fit_licences,
    scan_licences,
    train_licences,
)

# Synthetic test data.
HELD_OUT_EXAMPLES = {
    "Our code is available under the MIT license, so enjoy.": "MIT",
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This library is distributed under the GNU Lesser General Public License v2.1.": "LGPL",
    "it under the terms of the GNU General Public License as published by": "GPL",
    "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "The photographs are licensed CC BY-SA 3.0 by their authors.": "CC-BY-SA",
    "Content shared under a Creative Commons Attribution-NonCommercial-ShareAlike licence": "CC-BY-NC",
    "See https://creativecommons.org/licenses/by/4.0/ for the terms.": "CC-BY",
    "Everything here falls under the Apache License 2.0.": "Apache",
    "This tool is licensed under the Frobnitz Sharing License.": "unknown",
    "Released under the Vim License.": "unknown",
    "The MIT campus lies beside the river.": "none",
    "Wir gehen mit den Kindern mit.": "none",
    "Apache helicopters flew under the bridge.": "none",
    "My fishing license has expired.": "none",
}

# Synthetic test data.
SINGLE_LINE_EXAMPLES = {
    "Dual licensed under the MIT License or the GNU General Public License.": [
        "GPL",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "Copyright 2021 Example Ltd. All rights reserved. Released under the BSD License.": [
        "proprietary",
        "BSD",
    ],
    "The text is licensed under CC BY 4.0 and the pictures under CC BY-NC 4.0.": [
        "CC-BY-NC",
        "CC-BY",
    ],
    "Available under the GNU General Public License or the GNU Lesser General Public License.": [
        "GPL",
        "LGPL",
    ],
    "License: MPL 1.1/GPL 2.0/LGPL 2.1": ["GPL", "LGPL", "MPL"],
    "Licensed under the Eclipse Public License or the Apache License.": [
        "Apache",
        "unknown",
    ],
    "Released under the MIT License. This tool is licensed under the Frobnitz Sharing License.": [
        "MIT",
        "unknown",
    ],
    "Distributed under the MIT License. See LICENSE for more information.": ["MIT"],
    "Lizenziert unter der GNU GPL. Wir gehen mit den Kindern mit.": ["GPL"],
    "Lizenziert unter der GNU GPL mit einer Ausnahme.": ["GPL"],
    "Licensed under the GNU General Public License. The MIT campus lies beside the river.": [
        "GPL"
    ],
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation; either version 2.1 of the License.": [
        "LGPL"
    ],
}


@pytest.fixture(scope="module")
def model():
    return fit_licences([generate_text(seed, 1 + seed % 60) for seed in range(300)])


def test_detects_five_licences_in_sample(spark, sample, sample_rows):
    markers = {
        "All rights": "proprietary",
        "CC BY-NC": "CC-BY-NC",
        "GNU ": "GPL",
        "Apache": "Apache",
        "MIT Lic": "MIT",
    }
    expected = [
        (row["doc_id"], next((markers[m] for m in markers if m in row["text"]), "none"))
        for row in sample_rows
    ]
    assert collect_sorted_tuples(
        queries.document_licences(spark, sample), "doc_id", "licence"
    ) == sorted(expected)
    assert len({licence for _, licence in expected}) == 6


def test_classifies_held_out_examples(spark, model):
    actual = collect_sorted_tuples(
        scan_licences(
            create_corpus_df(spark, make_document_rows(HELD_OUT_EXAMPLES)), model
        ),
        "doc_id",
        "licence",
    )
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (licence for _, licence in actual), strict=True))
        == HELD_OUT_EXAMPLES
    )


def test_most_restrictive_licence_ranks_first_regardless_of_position(spark, model):
    text = f"Released under the MIT License.\n\n{generate_text(0, 50_000)} Licensed under CC BY-NC 4.0. {generate_text(1, 200)}"
    (row,) = rows_of(
        scan_licences(create_corpus_df(spark, make_document_rows([text])), model)
    )
    assert (row["licence"], row["terms"], row["similarity"]) == (
        "CC-BY-NC",
        "non-commercial",
        1,
    )
    assert [
        (finding["paragraph"], finding["licence"]) for finding in row["findings"]
    ] == [(2, "CC-BY-NC"), (0, "MIT")]


def test_detects_all_licences_on_a_single_line(spark, model):
    statements = (
        f"Licensed under the {family.names[0]}." for family in model.families.values()
    )
    long_line = " ".join(
        f"{generate_text(seed, 500)} {statement}"
        for seed, statement in enumerate(statements)
    )
    expected = SINGLE_LINE_EXAMPLES | {long_line: list(model.families)}
    result_df = scan_licences(
        create_corpus_df(spark, make_document_rows(expected)), model
    )
    actual = collect_sorted_tuples(
        result_df.selectExpr("doc_id", "licence", "findings.licence AS stated")
    )
    assert [row[1:] for row in actual] == [
        (licences[0], licences) for licences in expected.values()
    ]


def test_template_matches_only_its_own_family(model):
    matcher = _TemplateMatcher(model)
    paragraph = "Licensed under CC BY-NC 4.0."
    matched_families = [
        name
        for name in model.families
        if matcher.similarity(paragraph, name) >= model.min_similarity
    ]
    assert matched_families == ["CC-BY-NC"]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + make_duplicate_rows(), []],
    ids=["odd rows", "no rows"],
)
def test_rows_without_a_licence_have_no_findings(spark, rows):
    docs = create_corpus_df(spark, rows)
    result_df = scan_licences(docs, train_licences(docs))
    assert collect_sorted_tuples(result_df, "licence", "terms", "findings") == [
        ("none", None, [])
    ] * len(rows)
