import random

import pytest

from chatledger.llm.jobs import license_findings
from chatledger.llm.license_expressions import evaluate_postfix, to_postfix
from chatledger.llm.licenses import BASE_NOTICES, NOTICES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    plain_words,
    make_random_text,
    runs,
    with_extra_columns,
)
from tests.support import rows


def brute_force(text, notices):
    words = plain_words(text)
    return sorted(
        (start, phrase, label)
        for phrase, label in notices.items()
        for start, ngram in enumerate(runs(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


@pytest.mark.parametrize(
    "expression, postfix, openness",
    [
        ("MIT", "mit", 0.9),
        ("MIT OR GPL-2.0+ AND AGPL-3.0", "mit gpl-2.0+ agpl-3.0 and or", 0.9),
        ("(MIT OR GPL-2.0+) AND AGPL-3.0", "mit gpl-2.0+ or agpl-3.0 and", 0.3),
        (
            "ISC and GPL-3.0 with GCC-exception-3.1",
            "isc gpl-3.0 gcc-exception-3.1 with and",
            0.6,
        ),
        (
            "GPL-3.0 WITH Other-1.0 OR CC-BY-NC-SA-4.0",
            "gpl-3.0 other-1.0 with cc-by-nc-sa-4.0 or",
            0.4,
        ),
        ("LicenseRef-own. See the file -->", "licenseref-own", 0.5),
        pytest.param("(" * 5000 + "0BSD" + ")" * 5001, "0bsd", 1.0, id="deep"),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, postfix, openness):
    tokens, _ = to_postfix(expression)
    assert tokens == postfix.split() and evaluate_postfix(tokens)[0] == openness


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "OR",
        "MIT OR",
        "(MIT",
        "()",
        "(A OR B) WITH C",
        "A WITH B WITH C",
        "A WITH (B)",
    ],
)
def test_malformed_expressions_return_no_tokens(expression):
    assert to_postfix(expression) == ([], 0)


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        "CC",
        "By",
        "nc",
        "écc",
        "byé",
        "all rights",
        "Reserved",
        "x",
    ]
    texts = [*EDGE_CASE_TEXTS, "cc", "by", f"{make_random_text(0, 30_000)} CC_BY"]
    texts += [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", ".\n", ""]) for _ in range(20)
        )
        for _ in range(60)
    ]
    for text, num_words, findings in rows(
        scan_licenses(documents(spark, texts * 2)).select("text", "n_words", "findings")
    ):
        assert (num_words, sorted(findings)) == (
            len(plain_words(text)),
            brute_force(text, NOTICES),
        )


def test_most_restrictive_notice_determines_openness(spark):
    # These notices are synthetic test data and do not license anything.
    expected = {
        "no notice": (0.5, ()),
        "MIT License. All rights reserved.": (0.0, ("mit", "reserved")),
        "GNU Lesser General Public License": (0.6, ("lgpl", "gpl")),
        "/* SPDX-License-Identifier: MIT OR CC-BY-4.0 */": (
            0.9,
            ("mit", "cc-by-4.0", "cc-by"),
        ),
        "SPDX-License-Identifier: ISC All rights reserved": (0.0, ("isc", "reserved")),
        "SPDX-License-Identifier: MIT AND\nISC": (0.5, ("malformed-tag",)),
        "an SPDX license identifier is a name": (0.5, ()),
    }
    result_df = scan_licenses(documents(spark, expected)).select(
        "text", "openness", "findings.label"
    )
    assert {
        text: (openness, labels) for text, openness, labels in rows(result_df)
    } == expected


def test_preserves_extra_columns_and_handles_empty_input(spark):
    result_df = scan_licenses(
        with_extra_columns(documents(spark, ["cc0"]), "word", "openness")
    )
    assert (
        preserves_extra_columns(result_df, "word") and result_df.first().openness == 1
    )
    assert rows(scan_licenses(documents(spark, []))) == []


def test_license_findings_summarizes_base_notices(spark, tiny_dir):
    texts = dict(
        rows(
            spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")
        )
    )
    actual = rows(license_findings(spark, tiny_dir))
    assert len(actual) == len(texts) and any(row[2] for row in actual)
    for doc_id, _, *base_summary, labels, _ in actual:
        matches = brute_force(texts[doc_id], BASE_NOTICES)
        starts = [match[0] for match in matches]
        base_labels = sorted({match[2] for match in matches})
        assert base_summary == [
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(base_labels),
        ]
        assert set(base_labels) <= set(labels.split(","))
