"""Test license scanning against a brute-force regex search with every rule."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplyweave.llm import queries
from supplyweave.llm.licenses import (
    LicenseSignature,
    scan_licenses,
    get_default_signatures,
)
from tests.llm.support import (
    ASCII_LOWER,
    assert_jvm_only_plan,
    documents,
    read_generated_column,
    random_text,
    with_edge_case_rows,
)
from tests.support.results import index_by_key, rows

# Synthetic license notices and their expected labels.
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "under the terms of the GNU Lesser General Public\n * License, version 2.1": [
        "lgpl-2.1"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "This tool is NOT licensed under the MIT License.": ["disclaimed"],
    "Dual: MIT License or BSD 3-Clause. All rights reserved.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "mit",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Wir fahren mit dem Zug; the apache helicopter; a permit license": [],
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))


def reference_detections(text, signatures):
    normalized = f" {' '.join(tokenize(text))} "
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(signatures)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    outermost = [
        a
        for a in hits
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b < a) for b in hits
        )
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    ]
    return sorted(
        (*hit[:2], signatures[hit[2]].label, hit not in unsuppressed) for hit in hits
    )


def test_detections_match_search_without_keyword_prefilter(spark):
    rng = random.Random(1)
    mixed_texts = [
        " ".join([*rng.choices(list(NOTICES), k=4), random_text(rng, size)][::-1])
        for size in (0, 3, 50, 20_000)
    ]
    input_rows, texts = with_edge_case_rows([*NOTICES, *mixed_texts])
    scanned_df = scan_licenses(documents(spark, input_rows))
    results = index_by_key(
        scanned_df, "doc_id", "n_words", "detections", "labels", "score"
    )
    assert results.keys() == texts.keys()
    for doc_id, (n_words, detections, labels, score) in results.items():
        actual = sorted(
            (hit["start"], hit["end"], hit["label"], hit["suppressed"])
            for hit in detections
        )
        assert actual == reference_detections(texts[doc_id], get_default_signatures())
        assert n_words == len(tokenize(texts[doc_id]))
        assert labels == NOTICES.get(texts[doc_id], labels)
        assert (0 < score <= 1) if labels else score == 0
    assert_jvm_only_plan(scanned_df)


def test_resolves_overlaps_by_containment_then_priority_and_keeps_firm_labels(spark):
    signatures = [
        LicenseSignature("inner", 0.9, "b", "b"),
        LicenseSignature("first", 0.5, "b", "a b c"),
        LicenseSignature("twin", 0.8, "b", "a b c"),
        LicenseSignature("second", 0.7, "d", "c d"),
        LicenseSignature("firm", 0.2, "a", "x a", firm=True),
    ]
    docs_df = documents(spark, [(1, "a b c d"), (2, "c d b"), (3, "x a b c")])
    assert rows(scan_licenses(docs_df, signatures), "doc_id", "labels", "score") == [
        (1, ["first"], 0.5),
        (2, ["inner", "second"], 0.9),
        (3, ["firm", "first"], 0.5),
    ]


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_pattern_match_contains_its_keyword(data):
    for rule in get_default_signatures():
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" "), rule


def test_handles_empty_input(spark):
    assert rows(scan_licenses(documents(spark, []))) == []


def test_detects_base_phrases_in_generated_documents(spark, generated_dir):
    expected = []
    for doc_id, text in read_generated_column(
        generated_dir, "documents", "doc_id", "text"
    ).items():
        words = tokenize(text)
        phrases = [(rule.pattern.split(), rule.label) for rule in queries.BASE_PHRASES]
        hits = {
            pos: label
            for pos in range(len(words))
            for phrase, label in phrases
            if words[pos : pos + len(phrase)] == phrase
        }
        position_bounds = min(hits, default=None), max(hits, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                *position_bounds,
                ",".join(sorted(set(hits.values()))),
            )
        )
    actual = rows(queries.license_scan(spark, generated_dir))
    assert [row[:6] for row in actual] == sorted(expected)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )
