"""Test license family classification on held-out notices and non-license text."""

import pytest

from clickmart.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# Synthetic paragraphs mapped to their expected license families.
HELD_OUT_EXAMPLES = {
    "Our code is open source under the MIT license, see the file for details.": "MIT",
    "RELEASED UNDER THE MIT LICENSE!!": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
    "The tool comes under the Apache License, Version 2.0 only.": "Apache",
    "You may copy it under the GNU General Public License, version 3.": "GPL",
    "This library is under the GNU Lesser General Public License.": "LGPL",
    "The server is under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Photos are licensed under CC BY 2.0.": "CC-BY",
    "© 2021 Example Shop. All rights reserved.": "proprietary",
    "Licensed under the Frobnicator Community License.": "unknown",
    "This work is licensed under the Quux Public License, version 7.": "unknown",
    "The general said that the public may use the road.": "none",
    "We visited MIT last week.": "none",
    "All of the work is under review.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [generate_text(seed, 30) for seed in range(200)])
    )


def test_classifies_held_out_paragraphs_by_license_family(spark, model):
    texts = [
        f"{generate_text(1, 20, 'bb')}\n{paragraph}\n\n{generate_text(2, 20)}"
        for paragraph in HELD_OUT_EXAMPLES
    ]
    rows = scan_licenses(documents(spark, texts), model).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (row.license for row in rows), strict=True))
        == HELD_OUT_EXAMPLES
    )
    for row, text, paragraph in zip(rows, texts, HELD_OUT_EXAMPLES):
        assert row.confirmed == (row.license not in ("none", "unknown"))
        if row.license != "none":
            assert text.encode()[
                row.start_byte : row.end_byte
            ].decode() == paragraph.strip("©/ .!")


def test_scans_every_paragraph_of_long_text(spark, model):
    text = f"All rights reserved.\n{generate_text(1, 50_000)} Released under the MIT License."
    licenses_df = scan_licenses(documents(spark, [text]), model).orderBy("start_byte")
    assert [row.license for row in licenses_df.collect()] == ["proprietary", "MIT"]


def test_template_matching_does_not_confirm_reordered_words(spark, model):
    [row] = scan_licenses(
        documents(spark, ["Licensed under License Apache"]), model
    ).collect()
    assert not row.confirmed


def test_detects_no_license_in_edge_case_rows(odd_docs):
    rows = scan_licenses(odd_docs, train_license_model(odd_docs)).collect()
    assert [(row.license, row.probability) for row in rows] == [("none", None)] * len(
        make_edge_case_rows()
    )


def test_empty_corpus(no_docs):
    assert scan_licenses(no_docs, train_license_model(no_docs)).count() == 0
