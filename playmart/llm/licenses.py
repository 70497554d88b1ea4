"""Detect licence statements using prioritised signature rules and a keyword prefilter."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.frames import with_arrow_columns
from playmart.llm.license_rules import RULES, LicenseRule
from playmart.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, Words, split_words

# Phrases that are always reported, regardless of any overlapping rule matches.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_BASE_CONFIDENCE = 0.5
_KEYWORD_FILTER_MASK = np.uint64((1 << 18) - 1)
_SPANS_TYPE = "array<struct<label string, start long, stop long>>"


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    rule: LicenseRule


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Annotate each document with the licence statements found in its full text.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased, indexed from 0. Adds the
    columns ``n_words``; ``base_hits``, every occurrence of the ``base_phrases``; ``detections``, the ``rules``
    matches that remain after :func:`resolve_overlaps`; and ``score``, the probability that at least one label is
    correct. Hits and detections are arrays of ``label``, ``start`` and ``stop`` structs, sorted by position.

    A null or empty text yields no words, empty arrays and a score of 0. Rows are scanned independently, so ids may
    be null or duplicated. Empty input gives empty output, and existing columns with the same names are overwritten.
    """
    base_rules = [
        LicenseRule(
            label,
            tuple(frozenset([word]) for word in phrase.split()),
            re.escape(phrase),
            0,
            _BASE_CONFIDENCE,
        )
        for phrase, label in base_phrases.items()
    ]
    schema = (
        f"n_words long, base_hits {_SPANS_TYPE}, detections {_SPANS_TYPE}, score double"
    )
    return with_arrow_columns(
        docs,
        partial(_scan, _KeywordPrefilter(base_rules), _KeywordPrefilter(rules)),
        schema,
        "text",
    )


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Drop detections that overlap an accepted one of higher priority or are contained in any accepted one.

    Candidates are processed by descending priority, then descending length, then input order.
    """
    accepted = []
    accepted_by_position = defaultdict(list)
    for candidate in sorted(
        detections, key=lambda d: (-d.rule.priority, d.start - d.stop)
    ):
        overlapping = [
            other
            for pos in range(candidate.start, candidate.stop)
            for other in accepted_by_position[pos]
        ]
        if not any(
            other.rule.priority > candidate.rule.priority
            or (other.start <= candidate.start and candidate.stop <= other.stop)
            for other in overlapping
        ):
            accepted.append(candidate)
            for pos in range(candidate.start, candidate.stop):
                accepted_by_position[pos].append(candidate)
    return accepted


class _KeywordPrefilter:
    """Rule matcher that selects candidate rules by looking up their keywords in the word hashes of a text batch."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self.rules = list(rules)
        self.patterns = [
            re.compile(f" (?=({rule.pattern}) )".encode()) for rule in rules
        ]
        keywords = sorted(
            {word for rule in rules for group in rule.keywords for word in group}
        )
        hashes = split_words(
            pa.array([" ".join(keywords)]), LOWERCASE_ALPHANUMERIC_TABLE
        ).hashes()
        self.keywords = dict(zip(hashes.tolist(), keywords, strict=True))
        self.sieve = np.zeros(int(_KEYWORD_FILTER_MASK) + 1, bool)
        self.sieve[hashes & _KEYWORD_FILTER_MASK] = True
        self.opened_by = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for word in rule.keywords[0]:
                self.opened_by[word].append(rule_id)

    def matches(self, words: Words, hashes: np.ndarray) -> dict[int, list[Detection]]:
        """Return matches in rule order, keyed by row index, for each text that passes any rule's prefilter."""
        keywords_by_row, matches = defaultdict(set), {}
        positions = np.flatnonzero(self.sieve[hashes & _KEYWORD_FILTER_MASK])
        for row, word_hash in set(
            zip(words.owners(positions).tolist(), hashes[positions].tolist())
        ):
            if word_hash in self.keywords:
                keywords_by_row[row].add(self.keywords[word_hash])
        for row, keywords in keywords_by_row.items():
            rule_ids = sorted(
                {
                    rule_id
                    for word in keywords
                    for rule_id in self.opened_by.get(word, ())
                }
            )
            if rule_ids := [
                i
                for i in rule_ids
                if all(group & keywords for group in self.rules[i].keywords)
            ]:
                matches[row] = self._search(words, row, rule_ids)
        return matches

    def _search(self, words: Words, row: int, rule_ids: list[int]) -> list[Detection]:
        start, stop = words.bounds[row : row + 2]
        normalised = b" " + words.phrase(start, stop - start) + b" "
        space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))
        return [
            Detection(
                *np.searchsorted(space_offsets, _get_match_boundaries(match)).tolist(),
                self.rules[rule_id],
            )
            for rule_id in rule_ids
            for match in self.patterns[rule_id].finditer(normalised)
        ]


def _get_match_boundaries(match: re.Match) -> list[int]:
    return [match.start(match.re.groupindex.get("own", 1)) - 1, match.end(1)]


def _scan(base: _KeywordPrefilter, rules: _KeywordPrefilter, texts: pa.Array) -> list:
    words = split_words(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    hits, matches = base.matches(words, hashes), rules.matches(words, hashes)
    hits = [hits.get(row, []) for row in range(len(texts))]
    detections = [
        resolve_overlaps(matches[row]) if row in matches else []
        for row in range(len(texts))
    ]
    scores = [
        _combine_confidences(row_hits + row_detections)
        for row_hits, row_detections in zip(hits, detections)
    ]
    return [
        words.counts(),
        list(map(_to_sorted_spans, hits)),
        list(map(_to_sorted_spans, detections)),
        scores,
    ]


def _to_sorted_spans(detections: list[Detection]) -> list[tuple]:
    return [
        (d.rule.label, d.start, d.stop) for d in sorted(detections, key=lambda d: d[:2])
    ]


def _combine_confidences(detections: list[Detection]) -> float:
    max_by_label = {
        d.rule.label: d.rule.confidence
        for d in sorted(detections, key=lambda d: d.rule.confidence)
    }
    return 1.0 - prod(1 - confidence for confidence in max_by_label.values())
