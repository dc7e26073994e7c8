"""Tests for license phrase matching, SPDX tags and SPDX expressions. The license notices are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketbars.llm import queries, queries_sql
from marketbars.llm.license_expressions import TERMS, evaluate, to_postfix
from marketbars.llm.licenses import filter_by_license, scan_licenses
from tests.llm.support import assert_matches_sql, collect_by_doc_id, make_corpus

EXPRESSIONS = st.recursive(
    st.sampled_from(["mit", "gpl"]),
    lambda inner: st.builds("({})".format, inner)
    | st.builds("{} {} {}".format, inner, st.sampled_from(["and", "or"]), inner),
)


@given(EXPRESSIONS)
def test_expression_evaluation_matches_python_boolean_logic(expression):
    terms = TERMS[evaluate(to_postfix(expression)).rank]
    assert (terms == "permissive") == eval(expression, {"mit": True, "gpl": False})


@pytest.mark.parametrize(
    "expression, terms, licenses",
    [
        ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", "permissive", ("mit",)),
        (
            "(MIT OR GPL-3.0) AND CC-BY-NC-SA-4.0",
            "restricted",
            ("cc-by-nc-sa-4.0", "mit"),
        ),
        (
            "ISC AND GPL-2.0+ WITH Classpath-exception",
            "weak-copyleft",
            ("gpl-2.0+ with classpath-exception", "isc"),
        ),
        ("GPLv3 WITH Other-exception", "copyleft", ("gplv3 with other-exception",)),
        ("Mitre-1.0", "unknown", ("mitre-1.0",)),
        ("(" * 5000 + "0BSD" + ")" * 5000, "public-domain", ("0bsd",)),
    ],
    ids=range(6),
)
def test_evaluates_expression_to_terms_and_licenses(expression, terms, licenses):
    assert evaluate(to_postfix(expression)) == (TERMS.index(terms), licenses)


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "a b",
        "a or",
        "or a",
        "(a",
        "a)",
        "a (b)",
        "(a) with b",
        "a with (b)",
        "a with b with c",
        "+",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)


def test_scan_assigns_license_terms_and_confidence_score(spark):
    cases = [
        (
            "/* SPDX-License-Identifier: (GPL-2.0 OR MIT) */\nGNU General Public License",
            "permissive",
            1.0,
        ),
        (
            "<!-- SPDX-License-Identifier: MIT -->\n# spdx-license-identifier:MPL-2.0",
            "weak-copyleft",
            1.0,
        ),
        ("SPDX-License-Identifier: MIT OR", None, 0.3),
        (
            "Released under the MIT License or the GNU General\n * Public License.",
            "permissive",
            0.9,
        ),
        ("Under the GNU GPL 3 or later, and the MIT license", "copyleft", 0.9),
        (
            "All rights reserved. Redistribution and use in source and binary forms",
            "permissive",
            0.9,
        ),
        ("Tous droits réservés", "restricted", 0.6),
        ("CC BY-NC 4.0", "restricted", 0.6),
        ("Submit license forms; the acc bypass, émit license", None, 0.0),
        (None, None, 0.0),
    ]
    docs = make_corpus(spark, [text for text, *_ in cases])
    assert collect_by_doc_id(scan_licenses(docs), "text", "terms", "score") == cases
    assert collect_by_doc_id(
        filter_by_license(docs, "weak-copyleft", keep_unmarked=False), "doc_id"
    ) == [0, 1, 3, 5]


def test_restrictions_and_negations_are_not_classified_as_permissive(spark):
    cases = [
        ("Creative Commons Attribution-NoDerivs 3.0", "restricted"),
        ("Creative Commons Attribution-Share Alike 3.0", "copyleft"),
        ("Creative Commons Attribution Non-Commercial", "restricted"),
        ("Creative Commons Attribution 4.0 – ShareAlike – NonCommercial", "restricted"),
        ("Creative Commons Attribution-No Derivative Works", "restricted"),
        ("All rights reserved. Sent to you in cc by mistake.", "restricted"),
        ("This is not under the MIT License. All rights reserved.", "restricted"),
        (
            "It isn’t covered by the MIT License or the Apache License, but by the GNU GPL.",
            "copyleft",
        ),
        ("SPDX-License-Identifier: GPL-3.0-only Copyright 2020 Acme", "copyleft"),
        ("SPDX-License-Identifier: MIT GPL-3.0", None),
        ("Not under CC BY-SA", None),
        (
            "Under CC BY; sandwiches are not included. All rights reserved.",
            "permissive",
        ),
    ]
    docs = make_corpus(spark, [text for text, _ in cases])
    assert collect_by_doc_id(scan_licenses(docs), "text", "terms") == cases
    assert collect_by_doc_id(filter_by_license(docs), "doc_id") == [10, 11]


def test_reports_word_offsets_of_overlapping_and_adjacent_phrases(spark):
    (matches,) = collect_by_doc_id(
        scan_licenses(make_corpus(spark, ["é -- cc by cc by sa"])), "matches"
    )
    assert [(match.word, match.label) for match in matches] == [
        (1, "cc-by"),
        (3, "cc-by"),
        (3, "cc-by-sa"),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "small_dir"])
def test_license_scan_matches_reference_sql_for_common_licenses(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.license_scan(spark, input_dir),
        queries_sql.COMMON_LICENSE_NAMES,
        input_dir,
    )
