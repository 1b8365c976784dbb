"""Tests for license detection, suppression, and the query's literal license name statistics."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm import queries
from staylake.llm.license_rules import RULES, Rule
from staylake.llm.licenses import Scanner, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import run_sql, to_tuples

SCANNER = Scanner()


def standing(scanner: Scanner, text: str) -> list[str]:
    return [
        match.label for match in scanner.scan(text.encode())[1] if not match.suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("Licensed under the Apache License, Version 2.0", ["apache-2.0"]),
        ("the GNU Lesser General\n * Public License", ["lgpl"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License, version 3", ["agpl-3.0"]),
        (
            "GNU General Public License as published by\n# the Free Software Foundation; either"
            " version 3 of the License, or\n# (at your option) any later version.",
            ["gpl-3.0-or-later"],
        ),
        ("CC BY-NC-SA 4.0, or CC BY", ["cc-by-nc-sa", "cc-by"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", ["cc-by-nc-nd"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        (
            "© 2021 Made-up Ltd. All rights reserved.",
            ["copyright-notice", "all-rights-reserved"],
        ),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("Dual: BSD 3-Clause License / MPL-2.0", ["bsd-3-clause", "mpl-2.0"]),
        ("Er kam mit dem Zug, ohne license.", []),
        ("They submit license plates to the general public.", []),
    ],
)
def test_assigns_most_specific_labels_to_notices(text, labels):
    assert standing(SCANNER, text) == labels


def test_suppression_requires_enclosing_match_of_equal_or_higher_priority():
    rules = [
        Rule("wide", "a", "a b c d", 50),
        Rule("same", "a", "a b c d", 50),
        Rule("strong", "b", "b c", 90),
        Rule("weak", "d", "d", 50),
        Rule("overlapping", "e", "d e", 10),
        Rule("gated", "absent", "e", 99),
    ]
    assert standing(Scanner(rules), "a b c d e") == ["wide", "strong", "overlapping"]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 40))
def test_prefilter_has_no_false_negatives(first, data):
    for rule_index, rule in enumerate(RULES[first : first + 40], first):
        pattern = (
            rule.pattern.replace("[^ ]", "x").replace(r"\S", "x").replace(r"\d", "1")
        )
        text = data.draw(st.from_regex(pattern, fullmatch=True))
        assert rule_index in [
            match.rule for match in SCANNER.scan(text.encode())[1]
        ], text


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [None, "MIT license", "MIT license"], [None, 1, 1])
    actual = to_tuples(scan_licenses(docs).drop("detections"))
    assert actual == [(None, 0, [], 0), (1, 2, ["mit"], 0.8), (1, 2, ["mit"], 0.8)]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_counts_all_literal_license_names(spark, data_root, tmp_path):
    texts = run_sql("SELECT text FROM documents", data_root / "sf0.01")[
        "text"
    ].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        "MIT_license mit\x7flicense émit license",
        "lesser general public license",
    ]
    texts.append("word " * 50_000 + "Apache-License 2.0")
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = collect_by_id(queries.license_findings(spark, str(tmp_path)))
    names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    for doc_id, text in enumerate(texts):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        matches = [
            (start, label)
            for label, name in (
                (label, name.encode().split()) for label, name in names.items()
            )
            for start, word in enumerate(words)
            if word == name[0] and words[start : start + len(name)] == name
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert actual[doc_id][1:6] == (
            len(words),
            len(matches),
            first,
            last,
            ",".join(labels),
        )
        assert actual[doc_id].labels == ",".join(
            sorted({*labels, *standing(SCANNER, text or "")})
        )
