"""Tests for the license scan against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
import re
from functools import cache

import pytest

from matinee.llm.license_templates import (
    COMMON_TEMPLATES,
    PUBLISHED_TEXTS,
    LicenseTemplate,
)
from matinee.llm.licenses import MAX_TEMPLATES, scan_licenses
from matinee.llm.queries import license_matches, read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows


@cache
def shingles(text: str | None, width: int) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[shift:] for shift in range(width))))


def reference_license_scan(rows: list[tuple]) -> list[tuple]:
    best = {}
    for name, part, template_text in COMMON_TEMPLATES:
        width = min(5, len(shingles(template_text, 1)))
        template_shingles = set(shingles(template_text, width))
        span = 2 ** math.ceil(
            math.log2(int(len(shingles(template_text, width)) * 1.25))
        )
        stride = math.ceil(span / 2)
        for doc_id, text in rows:
            matches = [
                (i, s)
                for i, s in enumerate(shingles(text, width))
                if s in template_shingles
            ]
            for start in range(0, matches[-1][0] + 1 if matches else 0, stride):
                hits = [
                    (i, s) for i, s in matches if start <= i < start + span + stride - 1
                ]
                if (
                    containment := len({s for _, s in hits}) / len(template_shingles)
                ) >= 0.8:
                    candidate = (-containment, hits[0][0], hits[-1][0] + width)
                    best[doc_id, name, part] = min(
                        candidate, best.get((doc_id, name, part), candidate)
                    )
    return [
        (*key, -neg_containment, start, end)
        for key, (neg_containment, start, end) in best.items()
    ]


def test_scan_matches_brute_force_on_exact_and_corrupted_notices(spark):
    # The notices are deliberately corrupted for this test.
    rng, rows = random.Random(0), []
    for template in COMMON_TEMPLATES:
        for num_edits in range(4):
            words = template.text.upper().split()
            for _ in range(num_edits):
                words[rng.randrange(len(words))] = "smudge"
            padding = (
                generate_text(len(rows), rng.randrange(90)),
                generate_text(-len(rows), rng.randrange(3)),
            )
            rows.append((len(rows), "\n * ".join([padding[0], *words, padding[1]])))
    expected = reference_license_scan(rows)
    assert {row[1:3] for row in expected} == {
        template[:2] for template in COMMON_TEMPLATES
    }
    assert any(row[3] < 1 for row in expected)
    assert_same_rows(scan_licenses(table(spark, DOCUMENT_SCHEMA, rows)), expected)


def corrupt_license_text(text: str, edit_rate: float, rng: random.Random) -> str:
    """Deliberately corrupt a license text for testing by replacing, deleting or inserting words."""
    words = text.split()
    for index in rng.sample(range(len(words)), round(edit_rate * len(words))):
        words[index] = rng.choice(["smudge", "", f"{words[index]} Example Corp"])
    return " ".join(words)


def test_scan_matches_brute_force_on_edited_full_licenses(spark):
    rng, rows = random.Random(1), []
    for template in PUBLISHED_TEXTS:
        for edit_rate in (0.01, 0.035, 0.045, 0.2):
            padding = generate_text(len(rows), rng.randrange(700))
            rows.append(
                (
                    len(rows),
                    f"{padding} {corrupt_license_text(template.text, edit_rate, rng)} {padding}",
                )
            )
    expected = reference_license_scan(rows)
    assert {row[1:3] for row in expected} >= {
        template[:2] for template in PUBLISHED_TEXTS
    }
    assert sum(row[2] == "text" and row[3] < 0.85 for row in expected) >= 10
    assert_same_rows(scan_licenses(table(spark, DOCUMENT_SCHEMA, rows)), expected)


def test_lsh_bands_determine_which_candidates_are_verified(spark):
    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"made-up-{n}", "text", generate_text(n, 200))
        for n in range(100)
    ]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, 90)} {corrupt_license_text(template.text, 0.02, rng)} {generate_text(2000 + n, 80)}",
        )
        for n, template in enumerate(templates)
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    assert scan_licenses(docs, templates).count() == 100
    assert 20 <= scan_licenses(docs, templates, miss_probability=0.8).count() < 80


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (3, "x y reserved"),
        (4, "All rights reserved. " * 3000),
        (4, "All rights reserved. " * 3000),
        (None, "Released under the MIT License"),
        (5, generate_text(1, 150_000) + " CC BY-NC 4.0"),
        (6, generate_text(2, 500)),
    ]
    assert_same_rows(
        scan_licenses(add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))),
        [
            (4, "All-Rights-Reserved", "notice", 1.0, 0, 3),
            (None, "MIT", "name", 1.0, 1, 5),
            (5, "CC-BY-NC-4.0", "code", 1.0, 150_000, 150_005),
        ],
    )


def test_empty_input_or_blank_templates_return_no_matches(spark):
    assert scan_licenses(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()
    blank_templates = [
        LicenseTemplate("A", "null", None),
        LicenseTemplate("B", "empty", "..."),
    ]
    assert scan_licenses(
        table(spark, DOCUMENT_SCHEMA, [(1, "some words")]), blank_templates
    ).isEmpty()


def test_raises_when_templates_exceed_broadcast_limit(spark):
    with pytest.raises(ValueError):
        scan_licenses(
            table(spark, DOCUMENT_SCHEMA, []),
            COMMON_TEMPLATES[:1] * (MAX_TEMPLATES + 1),
        )


def test_query_matches_brute_force(spark, delivered_dir):
    expected = reference_license_scan(
        read_table(spark, delivered_dir, "documents")["doc_id", "text"].collect()
    )
    assert expected
    assert_same_rows(license_matches(spark, delivered_dir), expected)
