"""Test license detection. All notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playmart.llm import plans
from playmart.llm.license_rules import RULES, LicenseRule
from playmart.llm.licenses import (
    BASE_PHRASES,
    Detection,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    read_sample_texts,
    with_conflicting_columns,
)

LICENSE_NOTICE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR MIT-0 AND ISC": [
        "gpl-2.0",
        "mit-0",
        "isc",
    ],
    "SPDX-License-Identifier: MIT-0. Written at home and ISC": ["mit-0"],
    "Copyright ©2021": ["copyright"],
    "©1999 Nobody": ["copyright"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Copyright © 2021 Nobody. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Zug; the license plate said ABCC BY.": [],
}


def test_labels_each_notice_with_most_specific_rule(spark):
    results = collect_by_id(
        scan_licenses(make_documents_df(spark, list(LICENSE_NOTICE_CASES)))
    )
    labels = [
        list(dict.fromkeys(detection.label for detection in results[doc_id].detections))
        for doc_id in range(len(LICENSE_NOTICE_CASES))
    ]
    assert labels == list(LICENSE_NOTICE_CASES.values())
    assert [hit.label for hit in results[3].base_hits] == ["gpl"]
    assert all(
        (row.score > 0) == bool(row.detections) and row.score <= 1
        for row in results.values()
    )


@given(st.data())
@settings(deadline=None, max_examples=3, suppress_health_check=list(HealthCheck))
@pytest.mark.parametrize("part", range(8))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    assert len(RULES) > 200
    for rule in RULES[part::8]:
        words = set(data.draw(st.from_regex(rule.pattern, fullmatch=True)).split())
        assert all(group & words for group in rule.keywords), rule


def plain_detections(text):
    """Detect licenses by brute force, without the keyword prefilter, checking each match against all accepted ones."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    normalized_text = f" {' '.join(words)} "
    matches = []
    accepted = []
    for rule in RULES:
        for match in re.finditer(f" (?=(?P<all>{rule.pattern}) )", normalized_text):
            stop = len(normalized_text[: match.end("all")].split())
            matches.append(
                (
                    rule,
                    stop - len(match.groupdict().get("own", match["all"]).split(" ")),
                    stop,
                )
            )
    for rule, start, stop in sorted(
        matches, key=lambda m: (-m[0].priority, m[1] - m[2])
    ):
        higher_priority_overlaps = [
            a < stop and start < b
            for other, a, b in accepted
            if other.priority > rule.priority
        ]
        if not any(higher_priority_overlaps) and not any(
            a <= start and stop <= b for _, a, b in accepted
        ):
            accepted.append((rule, start, stop))
    return sorted((rule.label, start, stop) for rule, start, stop in accepted)


def test_prefiltered_scan_matches_brute_force(spark, data_root):
    texts = [
        row["text"] for row in read_sample_rows(data_root, "documents", "sf0.001")
    ] + [*LICENSE_NOTICE_CASES, " ".join(LICENSE_NOTICE_CASES)]
    results = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [sorted(results[doc_id].detections) for doc_id in range(len(texts))] == list(
        map(plain_detections, texts)
    )


def test_resolves_overlaps_by_priority_and_containment():
    def make_detection(label, start, stop, priority):
        return Detection(start, stop, LicenseRule(label, (), "", priority, 0.5))

    detections = [
        make_detection("inner", 1, 3, 1),
        make_detection("outer", 0, 4, 1),
        make_detection("twin", 0, 4, 1),
        make_detection("neighbour", 3, 6, 1),
        make_detection("weak", 8, 12, 1),
        make_detection("strong", 11, 13, 2),
    ]
    assert {detection.rule.label for detection in resolve_overlaps(detections)} == {
        "outer",
        "neighbour",
        "strong",
    }


def test_handles_edge_case_rows_and_matches_at_end_of_long_document(spark):
    long_text = generate_text(0, 50_000) + " All rights\nreserved. all-rights-reserved"
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, long_text, (None, "cc by"), (None, "cc by")]
        ),
        "score",
        "label",
    )
    rows = scan_licenses(docs_df).collect()
    assert sorted(len(row.base_hits) for row in rows) == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        1,
        2,
    ]
    assert [
        hit.start
        for row in rows
        if row.doc_id == len(EDGE_CASE_TEXTS)
        for hit in row.base_hits
    ] == [50_000, 50_003]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_plan_reports_all_base_phrase_occurrences(spark, data_root):
    results = collect_by_id(plans.detect_licenses(spark, str(data_root / "sf0.01")))
    for doc_id, text in read_sample_texts(data_root).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        occurrences = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in BASE_PHRASES.items()
            )
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in occurrences]
        labels = sorted({label for _, label in occurrences})
        expected = (
            len(words),
            len(occurrences),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert tuple(results[doc_id])[1:6] == expected
        assert set(labels) <= set(results[doc_id].labels.split(","))
