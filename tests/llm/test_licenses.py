"""Test license signatures, the keyword prefilter and overlap resolution."""

import re

from tests.llm.support import collect_column_by_id, documents
from trendmill.llm.licenses import (
    load_builtin_signatures,
    parse_signatures,
    with_licenses,
)

LICENSE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Released under the MIT License.": ["mit"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    "Apache License v2.0 with LLVM Exceptions": ["apache-2-llvm"],
    "the GNU General Public License, version 3.": ["gpl-3"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": ["gpl-2-or-later"],
    "GNU Lesser General Public License version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0 or later": ["agpl-3"],
    "GPLv2 with the Classpath Exception": ["gpl-2-classpath"],
    "Mozilla Public License, v. 2.0": ["mpl-2"],
    "the 3-Clause BSD License": ["bsd-3-clause"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "CC BY 4.0. Code: ISC licence. Tous droits réservés.": [
        "cc-by",
        "isc",
        "rights-reserved",
    ],
    "Er kam mit dem Apache, ohne license, by the boost of a gnu.": [],
    "submit license, acc by": [],
    "": [],
    None: [],
}


def test_assigns_most_specific_license_label(spark):
    result_df = with_licenses(
        documents(spark, LICENSE_CASES), load_builtin_signatures()
    )
    assert (
        dict(zip(LICENSE_CASES, collect_column_by_id(result_df, "licenses")))
        == LICENSE_CASES
    )
    scores = collect_column_by_id(result_df, "score")
    assert scores[:3] == [1, 1, 0.9] and scores[-4:] == [0] * 4


def test_keyword_prefilter_matches_exhaustive_scan(spark):
    signatures = load_builtin_signatures()
    actual = collect_column_by_id(
        with_licenses(documents(spark, LICENSE_CASES), signatures), "detections"
    )
    for text, detections in zip(LICENSE_CASES, actual):
        normalized = " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "
        assert {detection["signature"] for detection in detections} == {
            signature_id
            for signature_id, signature in enumerate(signatures)
            if re.search(f" (?:{signature.pattern}) ", normalized)
        }


def test_signature_patterns_are_unique_and_contain_their_keyword():
    signatures = load_builtin_signatures()
    assert len({signature.pattern for signature in signatures}) == len(signatures) > 200
    for _, priority, keyword, pattern in signatures:
        assert 0 < priority <= 100 and re.search(rf"\b{keyword}\b", pattern), pattern
        assert not re.search(r"(?<!\\)[A-Z]", pattern), pattern


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    signatures = parse_signatures(
        [
            "inner 99 b b",
            "outer 10 a a b c",
            "left 20 d d e",
            "right 30 e e f",
            "tie 30 f f g",
        ]
    )
    texts = ["b", "a b c", "d e f", "e f g", "d e, f g", "d e f g"]
    result_df = with_licenses(documents(spark, texts), signatures)
    assert collect_column_by_id(result_df, "licenses") == [
        ["inner"],
        ["outer"],
        *[["right"]] * 4,
    ]
    assert [
        tuple(detection.values())
        for detection in collect_column_by_id(result_df, "detections")[1]
    ] == [
        ("outer", 1, 10, 0, 3, False),
        ("inner", 0, 99, 1, 2, True),
    ]
