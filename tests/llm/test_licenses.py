"""Tests for license signature detection."""

import re

from clickloom.llm.license_rules import Rule, build_signature_rules
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.queries import license_findings
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
)

STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "version 2 of the GNU General Public License": ["gpl-2.0"],
    "Dual: GPLv3+ or LGPL-2.1; see the GPL FAQ": ["gpl-3.0", "lgpl-2.1", "gpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: CC-BY-SA-4.0": ["cc-by-sa-4.0"],
    "Photo: CC BY-NC-ND 4.0, text: CC BY": ["cc-by-nc-nd-4.0", "cc-by"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": ["cc-by-nc-sa-3.0"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Copyright © 2020 Somebody. All rights reserved.": ["copyright", "reserved"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Licensed under the MIT License.": ["mit"],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["reserved", "reserved"],
    "An Apache helicopter, mit Freunden, in general; rights and a driving license": [],
}


def test_builds_hundreds_of_rules_each_containing_its_keyword():
    rules = build_signature_rules()
    assert len({rule.pattern for rule in rules}) > 400
    assert all(
        rule.keyword in rule.pattern and not re.match(rule.pattern, "")
        for rule in rules
    )


def test_assigns_most_specific_license_label(spark):
    rows = scan_licenses(documents(spark, enumerate(STATEMENTS))).collect()
    assert {
        row.text: [finding.label for finding in row.licenses] for row in rows
    } == STATEMENTS


def test_filters_matches_by_containment_priority_rule_order_and_keyword(spark):
    rules = [
        Rule("inner", "b", "b", 99),
        Rule("outer", "a", "a b c", 50),
        Rule("same_interval", "a", "a b c", 50),
        Rule("weaker", "d", "c d", 10),
        Rule("apart", "e", "e", 1),
        Rule("gated", "absent", "f", 99),
    ]
    (row,) = scan_licenses(documents(spark, {1: "x, A b-c d e f bb"}), rules).collect()
    assert list(map(tuple, row.licenses)) == [("outer", 1, 4, 50), ("apart", 5, 6, 1)]


def test_base_phrases_match_python_reference(spark, stored, sample_texts):
    tricky_texts = [
        "cc by cc_BY acc by cc byé cc\xa0by",
        "all\nrights--reserved",
        "é cc by, " * 3000,
    ]
    texts = [*EDGE_CASE_TEXTS, *STATEMENTS, *tricky_texts, *sample_texts.values()]
    rows = [*enumerate(texts), *[(None, "CC BY")] * 2]
    findings = license_findings(
        spark, stored(with_conflicting_columns(documents(spark, rows)))
    ).collect()
    assert_same_rows(
        [row[:6] for row in findings],
        [(doc_id, *plain.base_phrases(text)) for doc_id, text in rows],
    )
    for row in findings:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    assert_preserves_extra_columns(
        scan_licenses(docs), ["n_words", "base_phrases", "licenses"]
    )
    assert not scan_licenses(docs.limit(0)).collect()
